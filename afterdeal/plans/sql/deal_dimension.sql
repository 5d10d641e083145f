SELECT deal_id, deal_date, year(deal_date)::INT AS vintage, total_consideration, multiple_paid,
       chairs, revenue_split, multiple_5y, sites, earn_out_period, deferred_payment,
       count(*) OVER deal AS n_rows,
       count(DISTINCT (deal_date, total_consideration + 0.0, multiple_paid, chairs, revenue_split,
                       multiple_5y, sites, earn_out_period, deferred_payment + 0.0)) OVER deal > 1
           AS has_conflict
FROM deals
WHERE row_pos > 0 AND total_consideration IS NOT NULL AND deal_id IS NOT NULL
WINDOW deal AS (PARTITION BY deal_id)
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY register_book, row_pos) = 1
