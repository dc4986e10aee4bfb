SELECT *,
       CASE WHEN production_year LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(production_year, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(production_year, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(production_year, '[0-9]{2}/[0-9]{4}')
            THEN try_strptime(production_year, '%m/%Y')::DATE END AS first_registration
FROM listings
