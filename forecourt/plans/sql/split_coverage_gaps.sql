WITH levels AS (
    SELECT make, model, level, coalesce(n_offers, 0) AS n,
           if(n > 400 AND (level > 0 OR n <= 100000), n, 0) AS n_split
    FROM {{crawl_plan}} AS plan
    LEFT JOIN {{search_tree}} AS tree USING (make, model)
), losses AS (
    SELECT make, model,
           sum(if(level = 0, n, 0))::BIGINT AS n_offers,
           sum(if(level = 0 AND n > 100000, n, 0))::BIGINT AS n_skipped,
           sum(CASE level WHEN 0 THEN n_split WHEN 1 THEN -n ELSE 0 END)::BIGINT AS lost_year,
           sum(CASE level WHEN 1 THEN n_split WHEN 2 THEN -n ELSE 0 END)::BIGINT AS lost_body,
           sum(CASE level WHEN 2 THEN n_split WHEN 3 THEN -n ELSE 0 END)::BIGINT AS lost_gear,
           sum(if(level = 3 AND n > 400, n - 400, 0))::BIGINT AS lost_overflow
    FROM levels
    GROUP BY make, model
)
SELECT *, n_offers - n_skipped - lost_year - lost_body - lost_gear - lost_overflow AS n_reachable
FROM losses
