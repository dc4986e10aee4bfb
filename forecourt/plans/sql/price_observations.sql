SELECT DISTINCT *
FROM (
    SELECT record_id, lower(trim(make_orig, ' ')) AS make, lower(trim(model_orig, ' ')) AS model,
           year(first_registration)::INTEGER AS year,
           TRY_CAST(regexp_extract(price, '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT) AS price
    FROM {{dated_listings}}
)
WHERE COLUMNS(*) IS NOT NULL AND price > 0
