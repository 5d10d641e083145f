-- uses: sheet_metrics, clean_deal_master
SELECT deal_id,
       (row_number() OVER (PARTITION BY deal_id ORDER BY rel_year, workbook, sheet_pos, sheet)
           - 1)::INT AS list_pos,
       ebitda,
       (count(*) OVER (PARTITION BY deal_id))::INT AS list_length
FROM sheet_metrics
JOIN sheets USING (workbook, sheet)
SEMI JOIN clean_deal_master USING (deal_id)
