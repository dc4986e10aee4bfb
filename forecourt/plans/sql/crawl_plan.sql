WITH used AS (
    SELECT lower(make_name) AS make, lower(model_name) AS model,
           TRY_CAST(sheet_row AS INTEGER) AS row_no,
           if(scrape_setting = 'All', 2024, TRY_CAST(scrape_setting AS INTEGER)) AS year
    FROM taxonomy
    WHERE make_name IS NOT NULL AND model_name IS NOT NULL
      AND regexp_full_match(sheet_row, '[0-9]+')
      AND regexp_full_match(scrape_setting, 'All|[0-9]{4}')
)
SELECT make, model,
       first(year ORDER BY row_no DESC, year DESC) AS year_to,
       min(row_no) AS first_row,
       CAST(row_number() OVER (ORDER BY make, min(row_no), model) AS INTEGER) AS plan_order,
       replace(replace(make, ' ', '-'), '/', '%2F') AS make_slug,
       replace(replace(model, ' ', '-'), '/', '%2F') AS model_slug
FROM used
WHERE row_no BETWEEN 1 AND 12666
GROUP BY make, model
