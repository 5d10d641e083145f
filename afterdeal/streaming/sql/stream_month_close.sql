-- uses: valid_postings
WITH first_reported AS (
    SELECT * FROM valid_postings
    WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY practice, measure, month_start ORDER BY posted_at, posting_id
    ) = 1
)
SELECT practice, month_start,
       max(amount) FILTER (measure = 'revenue') AS revenue,
       max(amount) FILTER (measure = 'gross_profit') AS gross_profit,
       max(amount) FILTER (measure = 'ebitda') AS ebitda,
       CASE WHEN count(*) = 3 THEN max(posted_at) END AS closed_at,
       (closed_at::DATE - last_day(month_start))::INT AS days_to_close
FROM first_reported
GROUP BY practice, month_start
