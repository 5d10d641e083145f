-- uses: driver_table
WITH scores AS (
    SELECT deal_id,
           (COLUMNS(* EXCLUDE deal_id) - avg(COLUMNS(* EXCLUDE deal_id)) OVER ())
               / nullif(stddev_pop(COLUMNS(* EXCLUDE deal_id)) OVER (), 0)
    FROM driver_table
)
SELECT * FROM scores WHERE COLUMNS(*) IS NOT NULL
