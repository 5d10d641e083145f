SELECT deal_id, deal_name, deal_date, total_consideration, multiple_paid, chairs, revenue_split,
       multiple_5y, sites, earn_out_period, deferred_payment
FROM deals
WHERE row_pos > 0 AND total_consideration IS NOT NULL
