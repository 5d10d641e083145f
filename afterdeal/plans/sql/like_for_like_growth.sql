-- uses: monthly_ledger
WITH this_year AS (
    SELECT practice, month_start, amount AS later FROM monthly_ledger WHERE measure = 'revenue'
), last_year AS (
    SELECT practice, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, later AS earlier
    FROM this_year
), paired AS (
    SELECT * FROM this_year FULL JOIN last_year USING (practice, month_start)
)
SELECT month_start, count(later + earlier) AS n_both,
       coalesce(sum(later) FILTER (earlier IS NOT NULL), 0) AS current_revenue,
       coalesce(sum(earlier) FILTER (later IS NOT NULL), 0) AS prior_revenue,
       current_revenue / nullif(prior_revenue, 0) - 1 AS growth_pct,
       count(*) FILTER (earlier IS NULL) AS n_added,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS added_revenue,
       count(*) FILTER (later IS NULL) AS n_lost,
       coalesce(sum(earlier) FILTER (later IS NULL), 0) AS lost_revenue
FROM paired
WHERE month_start BETWEEN DATE '2010-01-01' AND DATE '2021-07-01'
GROUP BY month_start
