-- uses: driver_table
SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_nulls,
       avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM driver_table UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE deal_id)))
GROUP BY ALL
