-- uses: select_practice_sheets
WITH titled AS (
    SELECT workbook, sheet, col_idx, coalesce(text_value, 'Unnamed: ' || col_idx) AS title
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS col_idx FROM select_practice_sheets)
    LEFT JOIN (SELECT * FROM cells WHERE row_idx = 7) USING (workbook, sheet, col_idx)
), counted AS (
    SELECT *,
           row_number() OVER (PARTITION BY workbook, sheet, title ORDER BY col_idx) - 1 AS repeats
    FROM titled
)
SELECT workbook, sheet, row_idx - 8 AS row_no, col_idx,
       if(repeats = 0, title, title || '.' || repeats) AS header, num_value, text_value, date_value
FROM (SELECT *, unnest([8, 9, 10, 11, 12]) AS row_idx FROM counted)
LEFT JOIN cells USING (workbook, sheet, row_idx, col_idx)
