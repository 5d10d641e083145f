SELECT workbook, sheet, sheet_pos
FROM sheets
WHERE sheet_state = 'visible'
QUALIFY row_number() OVER (PARTITION BY workbook ORDER BY sheet_pos, sheet) > 12
