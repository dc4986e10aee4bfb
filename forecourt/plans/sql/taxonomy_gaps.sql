WITH on_offer AS (
    SELECT make, model, count(*) AS n_offers, count(*) FILTER (price >= 20000) AS n_from_20000
    FROM {{distinct_offers}}
    WHERE make IS NOT NULL AND model IS NOT NULL
    GROUP BY make, model
)
SELECT make, model, 'not_in_taxonomy' AS gap, n_offers, n_from_20000
FROM on_offer
ANTI JOIN taxonomy ON lower(make_name) = make AND lower(model_name) = model
UNION ALL
SELECT make, model, 'no_offers', 0, 0
FROM {{crawl_plan}} AS plan
ANTI JOIN on_offer USING (make, model)
