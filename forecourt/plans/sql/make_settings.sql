WITH models AS (
    SELECT lower(make_name) AS make, lower(model_name) AS model,
           bool_or(scrape_setting = 'No') AS is_excluded,
           bool_or(scrape_setting = 'All') AS has_all_years,
           first(scrape_setting ORDER BY TRY_CAST(sheet_row AS HUGEINT) DESC, scrape_setting DESC)
               FILTER (regexp_full_match(scrape_setting, '[0-9]{4}')) AS year
    FROM taxonomy
    WHERE make_name IS NOT NULL AND model_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT make, count(*) AS n_models,
       coalesce(string_agg(model, '|' ORDER BY model) FILTER (is_excluded), '') AS excluded_models,
       coalesce(string_agg(model, '|' ORDER BY model) FILTER (has_all_years), '') AS all_year_models,
       coalesce(string_agg(model || '=' || year, '|' ORDER BY model), '') AS limited_models
FROM models
GROUP BY make
