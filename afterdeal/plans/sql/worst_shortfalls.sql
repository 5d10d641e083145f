-- uses: deal_variance
WITH totals AS (
    SELECT vintage, deal_id, count(*)::INT AS n_years, round(sum(delta), 2) AS shortfall
    FROM deal_variance GROUP BY ALL
)
SELECT vintage,
       (row_number() OVER (PARTITION BY vintage ORDER BY shortfall DESC, deal_id))::INT AS place,
       deal_id, n_years, shortfall,
       shortfall / sum(shortfall) OVER (PARTITION BY vintage) AS vintage_share
FROM totals
WHERE shortfall > 0
QUALIFY place <= 10
