WITH used AS (
    SELECT TRY_CAST(source_makeid AS DOUBLE)::BIGINT AS make_id,
           TRY_CAST(source_modelid AS DOUBLE)::BIGINT AS model_id,
           make_orig AS make_name, model_orig AS model_name, record_id
    FROM listings
    WHERE record_id IS NOT NULL AND make_orig IS NOT NULL AND model_orig IS NOT NULL
      AND regexp_full_match(source_makeid, '[0-9]{1,9}(\.0)?')
      AND regexp_full_match(source_modelid, '[0-9]{1,9}(\.0)?')
), totals AS (
    SELECT make_id, model_id, count(DISTINCT record_id) AS n_ads,
           count(DISTINCT (make_name, model_name)) AS n_spellings
    FROM used
    GROUP BY ALL
)
SELECT make_id, model_id, make_name, model_name, n_ads, n_spellings
FROM used JOIN totals USING (make_id, model_id)
GROUP BY make_id, model_id, make_name, model_name, n_ads, n_spellings
QUALIFY row_number() OVER (
    PARTITION BY make_id, model_id ORDER BY count(DISTINCT record_id) DESC, make_name, model_name
) = 1
