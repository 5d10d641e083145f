-- uses: annual_rollup
WITH ends AS (
    SELECT practice, deal_id,
           max(amount) FILTER (rel_year = 0) AS start_ebitda,
           max(amount) FILTER (rel_year = 2) AS end_ebitda
    FROM annual_rollup
    WHERE measure = 'ebitda'
    GROUP BY ALL
)
SELECT *, CASE WHEN end_ebitda / nullif(start_ebitda, 0) >= 0
               THEN sqrt(abs(end_ebitda / start_ebitda)) - 1 END AS cagr
FROM ends
