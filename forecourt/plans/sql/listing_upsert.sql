WITH loads AS (
    SELECT record_id, date_scraped,
           TRY_CAST(regexp_extract(price, '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT) AS old_price,
           TRY_CAST(regexp_extract(mileage, '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT) AS old_mileage
    FROM listings
    WHERE record_id IS NOT NULL
), stored AS (
    SELECT DISTINCT ON (record_id) *
    FROM loads
    ORDER BY record_id, date_scraped DESC, old_price DESC NULLS LAST, old_mileage DESC NULLS LAST
), sighted AS (
    SELECT DISTINCT ON (record_id) record_id, utc_day, price AS new_price, mileage AS new_mileage
    FROM {{keyed_sightings}}
    ORDER BY record_id, scraped_at DESC, row_id DESC
), paired AS (
    SELECT *, date_scraped IS NULL OR utc_day >= date_scraped AS applies
    FROM stored FULL JOIN sighted USING (record_id)
)
SELECT record_id, if(applies, utc_day, date_scraped) AS last_seen,
       if(applies, coalesce(new_price, old_price), old_price) AS price,
       if(applies, coalesce(new_mileage, old_mileage), old_mileage) AS mileage,
       CASE WHEN date_scraped IS NULL THEN 'inserted'
            WHEN price IS DISTINCT FROM old_price OR mileage IS DISTINCT FROM old_mileage
            THEN 'updated'
            ELSE 'unchanged' END AS action
FROM paired
