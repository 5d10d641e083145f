-- uses: latest_postings, deal_practices
SELECT practice, deal_id, measure,
       floor(date_diff('month', deal_date, month_start) / 12)::INT AS rel_year,
       sum(amount) AS amount, count(*)::INT AS n_months
FROM latest_postings
JOIN deal_practices USING (practice)
WHERE amount IS NOT NULL
GROUP BY ALL
