-- uses: stream_annual_rollup, deal_practices, sheet_metrics
WITH posted AS (
    SELECT deal_id, rel_year, sum(amount) AS ebitda, count(*) AS n_practices
    FROM stream_annual_rollup
    WHERE measure = 'ebitda' AND n_months = 12
    GROUP BY ALL
), owned AS (
    SELECT deal_id, count(*) AS n_practices FROM deal_practices GROUP BY ALL
), planned AS (
    SELECT deal_id, rel_year, sum(expected_ebitda) AS expected_ebitda
    FROM (SELECT DISTINCT * FROM sheet_metrics)
    GROUP BY ALL
)
SELECT deal_id, rel_year + 1 AS year_no, ebitda, expected_ebitda,
       round(expected_ebitda - ebitda, 2) AS delta, delta / expected_ebitda AS delta_pct
FROM posted
JOIN owned USING (deal_id, n_practices)
JOIN planned USING (deal_id, rel_year)
WHERE expected_ebitda > 0 AND delta > 0
