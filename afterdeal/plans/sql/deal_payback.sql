-- uses: deal_monthly_ledger, deal_dimension
WITH running AS (
    SELECT deal_id, rel_month,
           round(sum(ebitda) OVER (PARTITION BY deal_id ORDER BY rel_month), 2) AS earned
    FROM deal_monthly_ledger
    WHERE rel_month >= 0 AND ebitda IS NOT NULL
)
SELECT deal_id, count(*)::INT AS n_months,
       min(rel_month) FILTER (earned >= total_consideration) AS payback_month,
       arg_max(earned, rel_month) AS total_ebitda,
       total_ebitda / nullif(total_consideration, 0) AS recovered_share
FROM running
JOIN deal_dimension USING (deal_id)
GROUP BY deal_id, total_consideration
