-- uses: deal_variance
SELECT coalesce(vintage::TEXT, 'all') AS vintage_label,
       coalesce(year_no::TEXT, 'all') AS year_label,
       count(DISTINCT deal_id) AS n_deals, count(*) AS n_deal_years,
       count(*) FILTER (delta > 0) AS n_short,
       sum(v.ebitda) AS ebitda, sum(v.expected_ebitda) AS expected_ebitda,
       sum(delta) / nullif(sum(v.expected_ebitda), 0) AS delta_pct,
       median(v.delta_pct) AS median_delta_pct
FROM deal_variance v
GROUP BY CUBE (vintage, year_no)
HAVING count(*) > 0
