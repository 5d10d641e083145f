-- uses: correlation_extract
WITH banded AS (
    SELECT *, (1 + 4 * (rank() OVER (ORDER BY multiple_paid) - 1) // count(*) OVER ())::INT AS band
    FROM correlation_extract
    WHERE multiple_paid IS NOT NULL AND cagr_ebitda IS NOT NULL
)
SELECT band, count(*) AS n_rows, min(multiple_paid) AS min_multiple,
       max(multiple_paid) AS max_multiple, avg(diff_ebitda) AS mean_diff_ebitda,
       median(cagr_ebitda) AS median_cagr, avg((diff_ebitda > 0)::INT) AS share_growing
FROM banded
GROUP BY ALL
