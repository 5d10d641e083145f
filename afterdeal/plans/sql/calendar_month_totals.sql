-- uses: monthly_figures
SELECT workbook, strftime(month_start, '%Y-%m') AS month_label,
       sum(amount) FILTER (measure = 'revenue') AS revenue,
       sum(amount) FILTER (measure = 'gross_profit') AS gross_profit,
       sum(amount) FILTER (measure = 'ebitda') AS ebitda,
       count(*) AS n_values
FROM monthly_figures
GROUP BY ALL
