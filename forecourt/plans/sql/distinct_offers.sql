SELECT DISTINCT * REPLACE (lower(make) AS make, lower(model) AS model)
FROM offers
