WITH RECURSIVE links AS (
    SELECT a.deal_id, b.deal_id AS other FROM name_map a JOIN name_map b USING (practice)
    UNION
    SELECT a.deal_id, b.deal_id FROM sheet_map a JOIN sheet_map b USING (workbook, sheet)
), reachable (deal_id, reached) AS (
    SELECT deal_id, deal_id FROM (SELECT deal_id FROM name_map UNION SELECT deal_id FROM sheet_map)
    UNION
    SELECT r.deal_id, l.other FROM reachable r JOIN links l ON l.deal_id = r.reached
)
SELECT deal_id, min(reached) AS group_id, count(reached) AS group_size
FROM reachable
WHERE deal_id IS NOT NULL
GROUP BY ALL
