-- uses: monthly_ledger
WITH steps AS (
    SELECT *,
           lead(month_start) OVER (PARTITION BY practice, measure ORDER BY month_start) AS resumed
    FROM monthly_ledger
)
SELECT practice, measure,
       (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
       (resumed - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month_start, resumed) - 1)::INT AS n_months
FROM steps
WHERE n_months > 0
