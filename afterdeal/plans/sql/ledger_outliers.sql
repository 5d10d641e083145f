-- uses: monthly_ledger
WITH levels AS (
    SELECT practice, measure, median(amount) AS median_amount
    FROM monthly_ledger GROUP BY ALL HAVING count(*) >= 12
), spreads AS (
    SELECT practice, measure, median_amount, median(abs(amount - median_amount)) AS mad
    FROM monthly_ledger JOIN levels USING (practice, measure) GROUP BY ALL
)
SELECT practice, measure, month_start, amount, median_amount, mad,
       0.6745 * (amount - median_amount) / nullif(mad, 0) AS score
FROM monthly_ledger
JOIN spreads USING (practice, measure)
WHERE abs(score) > 3.5
