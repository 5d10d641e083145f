-- uses: extract_sheet_series
SELECT workbook, sheet, deal_id, rel_year, revenue, ebitda, expected_ebitda
FROM extract_sheet_series
JOIN sheet_map USING (workbook, sheet)
WHERE deal_id IS NOT NULL
