-- uses: driver_table
SELECT deal_id, multiple_paid, cagr_ebitda, ebitda_3y, diff_ebitda
FROM driver_table
