-- uses: reported_practices, monthly_figures, clean_deal_master
WITH priced AS (
    SELECT practice, deal_date FROM name_map JOIN clean_deal_master USING (deal_id)
), reasons AS (
    SELECT practice, CASE
        WHEN NOT EXISTS (FROM revenue_wide r WHERE r.practice = p.practice) THEN 'not_in_revenue'
        WHEN NOT EXISTS (FROM name_map m WHERE m.practice = p.practice) THEN 'not_in_name_map'
        WHEN NOT EXISTS (FROM name_map m WHERE m.practice = p.practice AND deal_id IS NOT NULL)
            THEN 'no_deal_id'
        WHEN NOT EXISTS (FROM priced m WHERE m.practice = p.practice) THEN 'no_priced_deal'
        WHEN NOT EXISTS (FROM priced m WHERE m.practice = p.practice AND deal_date IS NOT NULL)
            THEN 'no_deal_date'
    END AS reason
    FROM reported_practices p
)
SELECT practice, reason, count(amount) AS n_values,
       coalesce(sum(amount) FILTER (measure = 'revenue'), 0) AS lost_revenue
FROM reasons
LEFT JOIN monthly_figures USING (practice)
WHERE reason IS NOT NULL
GROUP BY ALL
