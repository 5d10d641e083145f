-- uses: clean_deal_master
WITH counts AS (
    SELECT deal_id, n_master_rows,
           (SELECT count(practice) FROM name_map m WHERE m.deal_id = d.deal_id) AS n_name_rows,
           (SELECT count(DISTINCT practice) FROM name_map m WHERE m.deal_id = d.deal_id)
               AS n_practices,
           (SELECT count(sheet) FROM sheet_map m WHERE m.deal_id = d.deal_id) AS n_sheet_rows,
           (SELECT count(DISTINCT (workbook, sheet)) FROM sheet_map m
            WHERE m.deal_id = d.deal_id AND sheet IS NOT NULL) AS n_sheets
    FROM (SELECT deal_id, count(*) AS n_master_rows FROM clean_deal_master GROUP BY ALL) d
    WHERE deal_id IS NOT NULL
)
SELECT * FROM counts
WHERE greatest(n_master_rows, n_name_rows, n_practices, n_sheet_rows, n_sheets) > 1
