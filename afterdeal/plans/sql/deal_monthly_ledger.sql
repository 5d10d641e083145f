-- uses: monthly_ledger, deal_practices
SELECT deal_id, month_start,
       date_diff('month', deal_date, month_start)::INT AS rel_month,
       floor(date_diff('month', deal_date, month_start) / 12)::INT AS rel_year,
       sum(amount) FILTER (measure = 'revenue') AS revenue,
       sum(amount) FILTER (measure = 'gross_profit') AS gross_profit,
       sum(amount) FILTER (measure = 'ebitda') AS ebitda
FROM monthly_ledger
JOIN deal_practices USING (practice)
GROUP BY ALL
