-- uses: deal_monthly_ledger, sheet_metrics, deal_dimension
WITH booked AS (
    SELECT deal_id, rel_year, measure, sum(amount) AS ledger_amount, count(*) AS n_booked
    FROM deal_monthly_ledger UNPIVOT (amount FOR measure IN (revenue, ebitda))
    GROUP BY ALL
), typed AS (
    SELECT deal_id, rel_year, measure, sum(amount) AS sheet_amount
    FROM (SELECT DISTINCT * FROM sheet_metrics) UNPIVOT (amount FOR measure IN (revenue, ebitda))
    GROUP BY ALL
)
SELECT deal_id, rel_year, measure, ledger_amount, sheet_amount,
       coalesce(n_booked, 0)::INT AS n_months,
       round(sheet_amount - ledger_amount, 2) AS gap,
       CASE WHEN sheet_amount IS NULL THEN 'ledger_only'
            WHEN ledger_amount IS NULL THEN 'sheet_only'
            WHEN n_booked < 12 THEN 'partial_year'
            WHEN abs(gap) <= 0.01 * abs(ledger_amount) THEN 'agrees'
            ELSE 'differs' END AS status
FROM booked
FULL JOIN typed USING (deal_id, rel_year, measure)
WHERE rel_year BETWEEN 0 AND 4
  AND deal_id IN (SELECT deal_id FROM deal_dimension WHERE deal_date IS NOT NULL)
