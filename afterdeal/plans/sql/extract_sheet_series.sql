-- uses: select_practice_sheets
SELECT s.workbook, s.sheet, rel_year,
       max(num_value) FILTER (col_idx = 2) AS revenue,
       max(num_value) FILTER (col_idx = 3) AS ebitda,
       max(num_value) FILTER (col_idx = 4) AS expected_ebitda
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS rel_year FROM select_practice_sheets) s
LEFT JOIN cells c ON c.workbook = s.workbook AND c.sheet = s.sheet AND row_idx = 8 + rel_year
GROUP BY ALL
