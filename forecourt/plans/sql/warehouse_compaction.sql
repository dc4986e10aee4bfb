SELECT record_id, date_scraped, ad_url, make_orig, model_orig, price, mileage,
       count(*) OVER (PARTITION BY record_id) - 1 AS n_removed
FROM (SELECT *, [coalesce('+' || cell, '') FOR cell IN [*COLUMNS(*)]] AS cells FROM listings)
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY cells) = 1
