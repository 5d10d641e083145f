-- uses: annual_rollup
SELECT practice, deal_id, rel_year,
       r.amount AS revenue, g.amount AS gross_profit, e.amount AS ebitda
FROM annual_rollup r
JOIN annual_rollup g USING (practice, deal_id, rel_year)
JOIN annual_rollup e USING (practice, deal_id, rel_year)
WHERE r.measure = 'revenue' AND g.measure = 'gross_profit' AND e.measure = 'ebitda'
