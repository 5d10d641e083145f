-- uses: select_practice_sheets
WITH anchors AS (
    SELECT workbook, sheet, min(row_idx) AS anchor
    FROM cells JOIN select_practice_sheets USING (workbook, sheet)
    WHERE col_idx = 1 AND text_value = 'Year 1'
    GROUP BY ALL
)
SELECT a.workbook, a.sheet, rel_year, anchor - 8 AS row_shift,
       max(num_value) FILTER (col_idx = 2) AS revenue,
       max(num_value) FILTER (col_idx = 3) AS ebitda,
       max(num_value) FILTER (col_idx = 4) AS expected_ebitda
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS rel_year FROM anchors WHERE anchor <> 8) a
LEFT JOIN cells c ON c.workbook = a.workbook AND c.sheet = a.sheet AND row_idx = anchor + rel_year
GROUP BY ALL
