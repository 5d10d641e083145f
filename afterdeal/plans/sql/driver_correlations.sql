-- uses: correlation_extract
WITH names AS (
    SELECT unnest(['cagr_ebitda', 'diff_ebitda', 'ebitda_3y', 'multiple_paid']) AS name
), long AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS line FROM correlation_extract)
    UNPIVOT (x FOR name IN (cagr_ebitda, diff_ebitda, ebitda_3y, multiple_paid))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.x AS x, b.x AS y
    FROM long a JOIN long b ON a.line = b.line AND a.name < b.name
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY x)
               + count(*) OVER (PARTITION BY column_a, column_b, x) / 2 AS rank_x,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY y)
               + count(*) OVER (PARTITION BY column_a, column_b, y) / 2 AS rank_y
    FROM pairs
)
SELECT column_a, column_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN ranked USING (column_a, column_b)
GROUP BY ALL
