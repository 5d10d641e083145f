-- Every figure of the monthly tables. copy_no numbers the lines that are equal throughout.
WITH lines AS (
    SELECT 'revenue' AS measure, * FROM revenue_wide
    UNION ALL BY NAME SELECT 'gross_profit' AS measure, * FROM gross_profit_wide
    UNION ALL BY NAME SELECT 'ebitda' AS measure, * FROM ebitda_wide
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM lines AS line
)
SELECT practice, workbook, measure, strptime(label, 'm_%Y_%m')::DATE AS month_start, amount, copy_no
FROM numbered UNPIVOT (amount FOR label IN (COLUMNS('^m_\d')))
