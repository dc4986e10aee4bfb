SELECT DISTINCT row_id, record_id, make, model, TRY_CAST(production_year[:4] AS INTEGER) AS year,
       year_to
FROM staged_records
JOIN {{crawl_plan}} AS plan ON make = lower(make_orig) AND model = lower(model_orig)
WHERE regexp_matches(production_year, '^[0-9]{4}') AND year <= year_to
