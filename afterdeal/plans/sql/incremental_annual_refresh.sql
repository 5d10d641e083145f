-- uses: monthly_ledger, ledger_upsert, deal_practices
WITH figures AS (
    SELECT practice, measure, month_start, amount AS earlier FROM monthly_ledger
    UNION ALL BY NAME
    SELECT practice, measure, month_start, amount AS later FROM ledger_upsert
), totals AS (
    SELECT deal_id, measure,
           floor(date_diff('month', deal_date, month_start) / 12)::INT AS rel_year,
           round(sum(earlier), 2) AS old_amount, round(sum(later), 2) AS new_amount
    FROM figures JOIN deal_practices USING (practice)
    GROUP BY ALL
)
SELECT *, CASE WHEN old_amount IS NULL THEN 'insert'
               WHEN new_amount IS NULL THEN 'delete'
               ELSE 'update' END AS change_type
FROM totals
WHERE old_amount IS DISTINCT FROM new_amount
