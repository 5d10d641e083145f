-- uses: extract_sheet_series
WITH contents AS (
    SELECT workbook, sheet,
           flatten(list([revenue, ebitda, expected_ebitda] ORDER BY rel_year)) AS figures
    FROM extract_sheet_series
    GROUP BY ALL
    HAVING bool_or(revenue <> 0 OR ebitda <> 0 OR expected_ebitda <> 0)
)
SELECT workbook, sheet,
       first(workbook) OVER members AS first_workbook,
       first(sheet) OVER members AS first_sheet,
       count(*) OVER (PARTITION BY figures) AS group_size
FROM contents
JOIN sheets USING (workbook, sheet)
WINDOW members AS (PARTITION BY figures ORDER BY workbook, sheet_pos, sheet)
QUALIFY group_size > 1
