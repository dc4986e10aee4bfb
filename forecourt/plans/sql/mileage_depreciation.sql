SELECT make, model, count(*) AS n_offers,
       exp(regr_intercept(ln(price), mileage / 10000)) AS price_at_zero,
       exp(regr_slope(ln(price), mileage / 10000)) AS value_kept
FROM {{distinct_offers}}
WHERE make IS NOT NULL AND model IS NOT NULL AND price > 0 AND mileage > 0 AND damaged IS NOT TRUE
GROUP BY make, model
HAVING count(*) >= 10 AND count(DISTINCT mileage) >= 2
