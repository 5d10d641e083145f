-- uses: deal_dimension
SELECT DISTINCT practice, deal_id, deal_date
FROM name_map
JOIN deal_dimension USING (deal_id)
WHERE practice IS NOT NULL AND deal_date IS NOT NULL
