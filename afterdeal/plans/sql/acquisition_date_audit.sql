-- uses: clean_deal_master
SELECT deal_id, practice, reported_date, deal_date
FROM revenue_wide
JOIN name_map USING (practice)
JOIN clean_deal_master USING (deal_id)
