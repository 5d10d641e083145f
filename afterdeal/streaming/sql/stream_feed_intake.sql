SELECT DISTINCT posting_id, practice, measure,
       date_trunc('month', period_date)::DATE AS month_start, amount,
       CASE WHEN practice IS NULL THEN 'no_practice'
            WHEN period_date IS NULL THEN 'no_period'
            WHEN measure IS NULL OR measure NOT IN ('revenue', 'gross_profit', 'ebitda')
                THEN 'bad_measure'
            WHEN amount IS NULL THEN 'withdrawal'
            ELSE 'figure' END AS status
FROM ledger_feed
