-- uses: extract_sheet_series
WITH series AS (
    SELECT workbook, sheet, measure, list(amount ORDER BY rel_year) AS years
    FROM extract_sheet_series
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (revenue, ebitda, expected_ebitda))
    GROUP BY ALL
)
SELECT workbook, sheet, deal_id, measure, years[1] AS year_0, years[2] AS year_1,
       years[3] AS year_2, years[4] AS year_3, years[5] AS year_4
FROM series
JOIN sheet_map USING (workbook, sheet)
WHERE deal_id IS NOT NULL
