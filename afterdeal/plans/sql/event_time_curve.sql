-- uses: deal_monthly_ledger
SELECT rel_month, count(*) AS n_deals, avg(revenue) AS mean_revenue,
       median(revenue) AS median_revenue, avg(ebitda) AS mean_ebitda,
       sum(ebitda) / nullif(sum(revenue), 0) AS margin
FROM deal_monthly_ledger
WHERE month_start < DATE '2020-03-01' AND revenue IS NOT NULL AND ebitda IS NOT NULL
GROUP BY ALL
