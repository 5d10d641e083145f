-- uses: monthly_figures
SELECT practice, measure, month_start, sum(amount) AS amount
FROM monthly_figures
WHERE practice IS NOT NULL AND copy_no = 1
GROUP BY ALL
