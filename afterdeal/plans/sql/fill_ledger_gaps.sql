-- uses: monthly_ledger
WITH steps AS (
    SELECT *, lead(amount) OVER series AS next_amount,
        coalesce(date_diff('month', month_start, lead(month_start) OVER series), 1) AS width
    FROM monthly_ledger
    WINDOW series AS (PARTITION BY practice, measure ORDER BY month_start)
)
SELECT practice, measure, (month_start + to_months(step::INT))::DATE AS month_start,
    if(step = 0, amount, amount + (next_amount - amount) * step / width) AS amount,
    if(step = 0, 0, width - 1)::INT AS gap_months
FROM (SELECT *, unnest(range(width)) AS step FROM steps)
