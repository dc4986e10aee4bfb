WITH bands AS (
    SELECT range AS price_from, range + 499 AS price_to FROM range(0, 50000, 500)
    UNION ALL SELECT range, range + 999 FROM range(50000, 400000, 1000)
    UNION ALL SELECT 400000, NULL
)
SELECT price_from, price_to, count(DISTINCT offer_id) AS n_offers, n_offers > 400 AS over_limit
FROM bands
LEFT JOIN offers
  ON price >= price_from AND price <= coalesce(price_to, 9223372036854775807) AND damaged IS NOT TRUE
GROUP BY price_from, price_to
