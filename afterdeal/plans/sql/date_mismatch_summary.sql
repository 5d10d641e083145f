-- uses: acquisition_date_audit
SELECT date_diff('month', deal_date, reported_date)::INT AS month_gap,
       count(*) AS n_rows,
       count(DISTINCT deal_id) AS n_deals,
       count(*) FILTER (deal_date <> reported_date) AS n_differing,
       count(*) FILTER ((deal_date < DATE '2017-03-01') <> (reported_date < DATE '2017-03-01'))
           AS n_cohort_flips
FROM (SELECT DISTINCT * FROM acquisition_date_audit)
WHERE deal_date IS NOT NULL AND reported_date IS NOT NULL
GROUP BY ALL
