-- uses: annual_rollup, sheet_metrics, acquisition_date_audit
SELECT y.practice, deal_id, rel_year + 1 AS year_no, actual.ebitda, planned.expected_ebitda,
       planned.expected_ebitda - actual.ebitda AS delta,
       delta / nullif(planned.expected_ebitda, 0) AS delta_pct
FROM annual_rollup y
LEFT JOIN sheet_metrics planned USING (deal_id, rel_year)
LEFT JOIN sheet_metrics actual USING (deal_id, rel_year)
JOIN acquisition_date_audit USING (deal_id)
WHERE measure = 'ebitda' AND rel_year BETWEEN 0 AND 4
  AND deal_date + to_years(rel_year + 1) < DATE '2020-03-01'
