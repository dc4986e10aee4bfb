SELECT *, median(price) OVER peers AS median_price, count(*) OVER peers AS n_peers,
       rank() OVER (PARTITION BY make, model, year ORDER BY price) AS price_rank
FROM {{price_observations}}
WINDOW peers AS (PARTITION BY make, model, year)
QUALIFY n_peers >= 5 AND price <= 0.75 * median_price
