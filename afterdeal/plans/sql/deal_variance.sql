-- uses: sheet_metrics, deal_dimension
WITH years AS (
    SELECT deal_id, rel_year + 1 AS year_no, vintage, count(*) AS n_sheets,
           sum(ebitda) AS ebitda, sum(expected_ebitda) AS expected_ebitda
    FROM (SELECT DISTINCT * FROM sheet_metrics)
    JOIN deal_dimension USING (deal_id)
    WHERE ebitda IS NOT NULL AND expected_ebitda IS NOT NULL
      AND deal_date + to_years(rel_year + 1) < DATE '2020-03-01'
    GROUP BY ALL
)
SELECT *, round(expected_ebitda - ebitda, 2) AS delta,
       delta / nullif(expected_ebitda, 0) AS delta_pct,
       sum(delta) OVER (PARTITION BY deal_id ORDER BY year_no) AS cum_delta
FROM years
