-- uses: extract_sheet_series
SELECT workbook, sheet, rel_year, num_value AS price,
       nullif(s.expected_ebitda, 0) AS expected_ebitda,
       num_value / nullif(s.expected_ebitda, 0) AS implied_multiple
FROM extract_sheet_series s
LEFT JOIN (SELECT * FROM cells WHERE row_idx = 4 AND col_idx = 5) USING (workbook, sheet)
