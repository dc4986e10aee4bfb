WITH RECURSIVE used AS (
    SELECT make, model, price
    FROM {{distinct_offers}}
    WHERE make IS NOT NULL AND model IS NOT NULL AND price >= 20000 AND damaged IS NOT TRUE
), ranges AS (
    SELECT make, model, min(price) AS price_from, max(price) AS price_to, 0 AS depth,
           count(*) AS n_offers
    FROM used
    GROUP BY make, model
    UNION ALL
    SELECT make, model, low, high, depth + 1, count(*)
    FROM (
        SELECT make, model, depth,
               unnest([price_from, (price_from::HUGEINT + price_to) // 2 + 1])::BIGINT AS low,
               unnest([(price_from::HUGEINT + price_to) // 2, price_to])::BIGINT AS high
        FROM ranges
        WHERE n_offers > 400 AND price_from < price_to
    ) AS halves
    JOIN used USING (make, model)
    WHERE price BETWEEN low AND high
    GROUP BY ALL
)
SELECT *, n_offers > 400 AS overflow
FROM ranges
WHERE n_offers <= 400 OR price_from = price_to
