-- uses: clean_deal_master, sheet_metrics
SELECT deal_id, rel_year, ebitda AS modeled_ebitda
FROM clean_deal_master
JOIN sheet_metrics USING (deal_id)
