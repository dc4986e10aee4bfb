SELECT record_id, date_scraped, make_orig, model_orig, price
FROM listings
WHERE location_country_code = 'DE' AND date_scraped >= '2024-01-01'
