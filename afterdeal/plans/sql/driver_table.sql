-- uses: clean_deal_master, mature_cohort, growth_metrics
SELECT d.* EXCLUDE (deal_name, deal_date), g.* EXCLUDE (workbook, sheet, deal_id, multiple_paid)
FROM clean_deal_master d
LEFT JOIN growth_metrics g ON g.deal_id = d.deal_id
WHERE d.deal_id IN (SELECT deal_id FROM mature_cohort)
