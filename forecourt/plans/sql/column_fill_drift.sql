WITH cells AS (
    FROM (SELECT date_scraped[:7] AS month, * FROM listings)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (month))))
), rates AS (
    SELECT month, column_name, count(*) AS n_rows, count(content) AS n_filled,
           n_filled / n_rows AS fill_rate
    FROM cells
    GROUP BY month, column_name
)
SELECT *, lag(fill_rate) OVER (PARTITION BY column_name ORDER BY month) AS previous_rate,
       coalesce(fill_rate < previous_rate / 2, false) AS dropped
FROM rates
