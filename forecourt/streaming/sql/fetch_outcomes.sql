SELECT kind, run_id, fetched_at, attempts,
       CASE WHEN http_status = 200 AND html != '' THEN 'readable'
            WHEN http_status IN (403, 429) THEN 'blocked'
            WHEN http_status IS NULL THEN 'no_answer'
            ELSE 'other' END AS outcome
FROM (SELECT 'search' AS kind, * FROM search_pages UNION ALL SELECT 'detail', * FROM detail_pages)
