-- uses: deal_monthly_ledger, deal_dimension
SELECT deal_id, month_start, (count(*) OVER twelve)::INT AS n_months,
       round(sum(revenue) OVER twelve, 2) AS ttm_revenue,
       round(sum(ebitda) OVER twelve, 2) AS ttm_ebitda,
       ttm_ebitda / nullif(ttm_revenue, 0) AS ttm_margin,
       CASE WHEN n_months = 12 AND ttm_ebitda > 0 THEN total_consideration / ttm_ebitda END
           AS effective_multiple
FROM deal_monthly_ledger
JOIN deal_dimension USING (deal_id)
WHERE revenue IS NOT NULL AND ebitda IS NOT NULL
WINDOW twelve AS (PARTITION BY deal_id ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
