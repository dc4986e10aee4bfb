WITH used AS (
    SELECT * FROM listings WHERE seller_id IS NOT NULL AND record_id IS NOT NULL
)
SELECT seller_id,
       (SELECT seller_companyname FROM used
        WHERE seller_id = own.seller_id AND seller_companyname IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT record_id) DESC, 1 LIMIT 1) AS company_name,
       (SELECT seller_type FROM used
        WHERE seller_id = own.seller_id AND seller_type IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT record_id) DESC, 1 LIMIT 1) AS seller_type,
       coalesce(bool_or(seller_isdealer = 'True'), false) AS is_dealer,
       count(DISTINCT record_id) AS n_ads,
       count(DISTINCT lower(trim(make_orig, ' '))) AS n_makes,
       min(date_scraped) AS first_seen, max(date_scraped) AS last_seen
FROM used AS own
GROUP BY seller_id
