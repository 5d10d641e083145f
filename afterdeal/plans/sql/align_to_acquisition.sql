-- uses: monthly_figures, clean_deal_master
SELECT practice, deal_id, deal_date, measure, month_start, amount,
       date_diff('month', deal_date, month_start)::INT AS rel_month,
       (DATE '2000-01-01' + to_months(rel_month))::DATE AS rel_date
FROM monthly_figures
JOIN name_map USING (practice)
JOIN clean_deal_master USING (deal_id)
WHERE deal_date IS NOT NULL AND practice IN (SELECT practice FROM revenue_wide)
