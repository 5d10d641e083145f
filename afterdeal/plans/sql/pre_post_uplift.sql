-- uses: deal_monthly_ledger
SELECT deal_id, measure,
       (count(*) FILTER (rel_month BETWEEN -12 AND -1))::INT AS pre_months,
       avg(amount) FILTER (rel_month BETWEEN -12 AND -1) AS pre_mean,
       (count(*) FILTER (rel_month BETWEEN 0 AND 11))::INT AS post_months,
       avg(amount) FILTER (rel_month BETWEEN 0 AND 11) AS post_mean,
       (post_mean - pre_mean) / nullif(abs(pre_mean), 0) AS uplift_pct
FROM deal_monthly_ledger UNPIVOT (amount FOR measure IN (revenue, gross_profit, ebitda))
WHERE month_start < DATE '2020-03-01'
GROUP BY deal_id, measure
HAVING pre_months > 0 AND post_months > 0
