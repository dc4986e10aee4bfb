WITH marked AS (
    SELECT *,
           price IS DISTINCT FROM lag(price) OVER (PARTITION BY record_id ORDER BY scraped_at, row_id)
               AS is_start
    FROM {{keyed_sightings}}
    WHERE price IS NOT NULL
), numbered AS (
    SELECT *,
           sum(is_start::INTEGER) OVER (PARTITION BY record_id ORDER BY scraped_at, row_id)::INTEGER
               AS version
    FROM marked
)
SELECT record_id, version, price, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER versions AS valid_to, count(*) AS n_sightings,
       price - lag(price) OVER versions AS price_change
FROM numbered
GROUP BY record_id, version, price
WINDOW versions AS (PARTITION BY record_id ORDER BY version)
