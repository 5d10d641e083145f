-- uses: monthly_ledger, latest_postings
SELECT practice, measure, month_start, coalesce(p.amount, l.amount) AS amount, posting_id,
       CASE WHEN posting_id IS NULL THEN 'kept'
            WHEN l.amount IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM monthly_ledger l
FULL JOIN latest_postings p USING (practice, measure, month_start)
WHERE posting_id IS NULL OR p.amount IS NOT NULL
