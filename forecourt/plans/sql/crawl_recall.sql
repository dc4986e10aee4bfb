WITH wanted AS (
    SELECT make, model, listed_at,
           EXISTS (SELECT 1 FROM listings WHERE record_id = offered.record_id) AS is_loaded
    FROM {{wanted_offers}} AS offered
    WHERE epoch_us(listed_at) < epoch_us(TIMESTAMP '2024-03-01')
)
SELECT make, model, count(listed_at) AS n_wanted, count(*) FILTER (is_loaded) AS n_loaded,
       n_loaded / nullif(n_wanted, 0) AS recall,
       min(listed_at) FILTER (NOT is_loaded) AS oldest_missing
FROM {{crawl_plan}} AS plan
LEFT JOIN wanted USING (make, model)
GROUP BY make, model
