-- uses: monthly_ledger
WITH revenue AS (
    SELECT * FROM monthly_ledger WHERE measure = 'revenue'
), base AS (
    SELECT *, sum(amount) OVER (PARTITION BY practice) AS base_revenue
    FROM revenue
    WHERE month_start BETWEEN DATE '2019-03-01' AND DATE '2020-02-01' AND amount > 0
    QUALIFY count(*) OVER (PARTITION BY practice) = 12
), later AS (
    SELECT r.practice, base_revenue, r.month_start, r.amount / b.amount AS ratio,
           first(r.month_start) OVER (PARTITION BY r.practice ORDER BY ratio, r.month_start)
               AS trough_month
    FROM revenue r
    JOIN base b ON b.practice = r.practice AND month(b.month_start) = month(r.month_start)
    WHERE r.month_start >= DATE '2020-03-01'
)
SELECT practice, max(base_revenue) AS base_revenue, trough_month, min(ratio) AS trough_ratio,
       min(month_start) FILTER (month_start > trough_month AND ratio >= 1) AS recovery_month
FROM later
GROUP BY practice, trough_month
