WITH in_0 AS (
    SELECT *, count(*) OVER (PARTITION BY make, model) AS hits FROM {{wanted_offers}}
), in_1 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY make, model, first_reg_year) AS hits)
    FROM in_0
    WHERE hits BETWEEN 401 AND 100000 AND first_reg_year >= 1940
), in_2 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY make, model, first_reg_year, body_type) AS hits)
    FROM in_1
    WHERE hits > 400 AND body_type IN {{searched_body_types}}
), in_3 AS (
    SELECT * FROM in_2 WHERE hits > 400 AND gear IN ('A', 'M', 'S')
), members AS (
    SELECT 0 AS level, * FROM in_0 UNION ALL SELECT 1, * FROM in_1
    UNION ALL SELECT 2, * FROM in_2 UNION ALL SELECT 3, * FROM in_3
)
SELECT make, model, make_slug, model_slug, year_to, level,
       if(level >= 1, first_reg_year, NULL) AS year,
       if(level >= 2, body_type, NULL) AS body_type,
       if(level >= 3, gear, NULL) AS gear,
       count(*) AS n_offers
FROM members
GROUP BY ALL
