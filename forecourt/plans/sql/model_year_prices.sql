SELECT make, model, year, count(*) AS n_prices, min(price) AS min_price,
       median(price) AS median_price, avg(price) AS mean_price, max(price) AS max_price
FROM {{price_observations}}
GROUP BY make, model, year
