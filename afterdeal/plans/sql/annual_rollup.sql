-- uses: align_to_acquisition
SELECT practice, deal_id, measure, floor(rel_month / 12)::INT AS rel_year, sum(amount) AS amount
FROM align_to_acquisition
GROUP BY ALL
