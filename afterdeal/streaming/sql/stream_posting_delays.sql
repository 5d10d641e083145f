-- uses: valid_postings
SELECT date_trunc('week', posted_at)::DATE AS week_start, measure,
       count(*) AS n_postings, count(DISTINCT practice) AS n_practices,
       count(*) FILTER (date_diff('month', month_start, posted_at) >= 2) AS n_reopened,
       max(date_diff('month', month_start, posted_at))::INT AS max_delay
FROM valid_postings
GROUP BY ALL
