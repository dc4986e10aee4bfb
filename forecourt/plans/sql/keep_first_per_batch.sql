SELECT batch_id, record_id, row_id, scraped_at, ad_title, price, mileage,
       count(*) OVER (PARTITION BY batch_id, record_id) - 1 AS n_dropped
FROM {{keyed_sightings}}
QUALIFY row_number() OVER (PARTITION BY batch_id, record_id ORDER BY row_id) = 1
