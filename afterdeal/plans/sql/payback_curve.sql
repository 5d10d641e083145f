-- uses: deal_payback, deal_monthly_ledger, deal_dimension
WITH observed AS (
    SELECT vintage, payback_month, coalesce(payback_month, max(rel_month)) AS last_open_month
    FROM deal_payback
    JOIN deal_dimension USING (deal_id)
    JOIN deal_monthly_ledger USING (deal_id)
    WHERE ebitda IS NOT NULL
    GROUP BY deal_id, vintage, payback_month
), steps AS (
    SELECT vintage, rel_month,
           count(*) FILTER (last_open_month >= rel_month) AS n_open,
           count(*) FILTER (payback_month = rel_month) AS n_paid_back
    FROM (SELECT DISTINCT vintage, payback_month AS rel_month FROM observed)
    JOIN observed USING (vintage)
    WHERE rel_month IS NOT NULL
    GROUP BY ALL
)
SELECT *, 1 - product(1 - n_paid_back / n_open) OVER (PARTITION BY vintage ORDER BY rel_month)
              AS paid_back_share
FROM steps
