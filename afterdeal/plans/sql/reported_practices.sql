SELECT practice
FROM (SELECT practice FROM revenue_wide
      UNION SELECT practice FROM gross_profit_wide
      UNION SELECT practice FROM ebitda_wide)
WHERE practice IS NOT NULL
