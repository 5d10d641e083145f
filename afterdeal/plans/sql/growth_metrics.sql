-- uses: sheet_metrics, clean_deal_master, mature_cohort
WITH pairs AS (
    SELECT workbook, sheet, deal_id,
           nullif(early.ebitda, 0) AS ebitda_1y, nullif(early.revenue, 0) AS revenue_1y,
           nullif(late.ebitda, 0) AS ebitda_3y, nullif(late.revenue, 0) AS revenue_3y
    FROM sheet_metrics early
    JOIN sheet_metrics late USING (workbook, sheet, deal_id)
    WHERE early.rel_year = 0 AND late.rel_year = 2
)
SELECT pairs.*,
       ebitda_1y / revenue_1y AS margin_1y,
       ebitda_3y / revenue_3y AS margin_3y,
       revenue_3y - revenue_1y AS abs_revenue_growth,
       margin_3y - margin_1y AS margin_expansion,
       CASE WHEN ebitda_3y / ebitda_1y < 0 THEN -1
            ELSE sqrt(abs(ebitda_3y / ebitda_1y)) - 1 END AS cagr_ebitda,
       ebitda_3y - ebitda_1y AS diff_ebitda,
       multiple_paid
FROM pairs
JOIN clean_deal_master USING (deal_id)
SEMI JOIN mature_cohort USING (deal_id)
