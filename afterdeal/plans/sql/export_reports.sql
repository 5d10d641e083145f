-- uses: sheet_metrics_wide, ebitda_variance, correlation_extract, model_matrix
SELECT 'acquisition_dates' AS export_name,
       count(*) AS row_count, count(DISTINCT deal_id) AS deal_count
FROM acquisition_date_audit
UNION ALL
SELECT 'sheet_' || measure, count(deal_id), count(DISTINCT deal_id)
FROM (SELECT unnest(['revenue', 'ebitda', 'expected_ebitda']) AS measure)
LEFT JOIN sheet_metrics_wide USING (measure)
GROUP BY measure
UNION ALL SELECT 'ebitda_variance', count(*), count(DISTINCT deal_id) FROM ebitda_variance
UNION ALL SELECT 'growth_metrics', count(*), count(DISTINCT deal_id) FROM growth_metrics
UNION ALL SELECT 'correlation_extract', count(*), count(DISTINCT deal_id) FROM correlation_extract
UNION ALL
SELECT 'importance_' || unnest(['diff_ebitda', 'cagr_ebitda']),
       if(EXISTS (FROM model_matrix), 7, 0), NULL
