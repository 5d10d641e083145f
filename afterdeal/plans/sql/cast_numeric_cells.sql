-- uses: select_practice_sheets
SELECT workbook, sheet, row_idx, col_idx, text_value,
       CASE WHEN regexp_full_match(text_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text_value AS DOUBLE))
            THEN try_cast(text_value AS DOUBLE) END AS parsed_value,
       if(parsed_value IS NULL, 'rejected', 'number') AS status
FROM cells
JOIN select_practice_sheets USING (workbook, sheet)
WHERE text_value IS NOT NULL AND num_value IS NULL
  AND (row_idx BETWEEN 8 AND 12 AND col_idx BETWEEN 2 AND 4 OR row_idx = 4 AND col_idx = 5)
