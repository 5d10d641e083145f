SELECT DISTINCT posting_id, posted_at, practice, measure,
       date_trunc('month', period_date)::DATE AS month_start, amount
FROM ledger_feed
WHERE practice IS NOT NULL AND period_date IS NOT NULL
  AND measure IN ('revenue', 'gross_profit', 'ebitda')
