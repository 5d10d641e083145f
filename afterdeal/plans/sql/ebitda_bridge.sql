-- uses: deal_monthly_ledger
WITH full_years AS (
    SELECT deal_id, rel_year, sum(revenue) AS r, sum(gross_profit) AS g, sum(ebitda) AS e
    FROM deal_monthly_ledger
    GROUP BY ALL
    HAVING count(revenue + gross_profit + ebitda) = 12 AND r > 0
)
SELECT b.deal_id, b.rel_year, b.e - a.e AS ebitda_change,
       (b.r - a.r) * a.g / a.r AS revenue_effect,
       (b.g / b.r - a.g / a.r) * b.r AS margin_effect,
       (a.g - a.e) - (b.g - b.e) AS overhead_effect
FROM full_years a
JOIN full_years b ON b.deal_id = a.deal_id AND b.rel_year = a.rel_year + 1
