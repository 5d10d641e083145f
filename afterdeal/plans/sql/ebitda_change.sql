-- uses: ebitda_variance
SELECT deal_id, late.ebitda AS ebitda_3y, early.ebitda AS ebitda_1y,
       late.ebitda - early.ebitda AS diff_ebitda
FROM ebitda_variance late
JOIN ebitda_variance early USING (deal_id)
WHERE late.year_no = 3 AND early.year_no = 1
