-- uses: clean_deal_master, acquisition_date_audit, mature_cohort, growth_metrics, model_matrix
WITH stages (stage_no, stage, n_rows, n_deals) AS (
    SELECT 1, 'listed', count(*), count(DISTINCT deal_id) FROM deals WHERE row_pos > 0
    UNION ALL SELECT 2, 'priced', count(*), count(DISTINCT deal_id) FROM clean_deal_master
    UNION ALL SELECT 3, 'linked', count(*), count(DISTINCT deal_id) FROM acquisition_date_audit
    UNION ALL SELECT 4, 'mature', count(*), count(DISTINCT deal_id) FROM mature_cohort
    UNION ALL SELECT 5, 'with_sheet', count(*), count(DISTINCT deal_id) FROM growth_metrics
    UNION ALL SELECT 6, 'modeled', count(*), count(DISTINCT deal_id) FROM model_matrix
)
SELECT *, lag(n_deals) OVER (ORDER BY stage_no) - n_deals AS deals_lost
FROM stages
