-- uses: select_practice_sheets
SELECT workbook, sheet, deal_id,
       CASE WHEN sheet_pos IS NULL THEN 'stale'
            WHEN deal_id IS NULL THEN 'unassigned'
            WHEN count(deal_id) OVER (PARTITION BY workbook, sheet) > 1 THEN 'conflict'
            ELSE 'kept' END AS status
FROM (SELECT DISTINCT * FROM sheet_map WHERE sheet IS NOT NULL)
LEFT JOIN select_practice_sheets USING (workbook, sheet)
UNION ALL
SELECT workbook, sheet, NULL, 'new'
FROM select_practice_sheets
ANTI JOIN sheet_map USING (workbook, sheet)
