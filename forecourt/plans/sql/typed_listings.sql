WITH parsed AS (
    SELECT *, [price, mileage, kw, seats, cylinders_volume, weight] AS texts,
           [
               TRY_CAST(regexp_extract(
                   replace(text, ',', ''), '^([0-9]{1,9})(\.0| km| cc| kg)?$', 1
               ) AS INTEGER)
               FOR text IN texts
           ] AS numbers,
           CASE vehicle_hadaccident WHEN 'True' THEN true WHEN 'False' THEN false END AS had_accident,
           CASE WHEN NOT regexp_full_match(location_zip, '[0-9]+') THEN 0
                WHEN location_country_code IN ('DE', 'ES', 'FR', 'IT') THEN 5
                WHEN location_country_code IN ('AT', 'BE', 'LU', 'NL') THEN 4
                ELSE 0 END AS zip_width
    FROM {{dated_listings}}
)
SELECT record_id, date_scraped, numbers[1]::BIGINT AS price, numbers[2]::BIGINT AS mileage,
       numbers[3] AS kw, numbers[4] AS seats, numbers[5] AS cylinders_volume, numbers[6] AS weight,
       first_registration, had_accident,
       repeat('0', greatest(zip_width - length(location_zip), 0)) || location_zip AS location_zip,
       CAST(
           list_count(texts) - list_count(numbers)
           + if(production_year IS NOT NULL AND first_registration IS NULL, 1, 0)
           + if(vehicle_hadaccident IS NOT NULL AND had_accident IS NULL, 1, 0)
       AS INTEGER) AS n_invalid
FROM parsed
