WITH fetches AS (
    SELECT *, NOT coalesce(http_status = 200 AND html != '', false) AS has_failed,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM detail_pages
)
SELECT url, count(*) OVER (PARTITION BY url) AS n_failures, fetched_at AS last_failed_at,
       http_status AS last_status,
       CASE WHEN age > 1 THEN 'recovered'
            WHEN url IN (SELECT ad_url FROM listings) THEN 'loaded'
            WHEN http_status IN (404, 410) THEN 'gone'
            ELSE 'retry' END AS state
FROM fetches
WHERE has_failed
QUALIFY age = min(age) OVER (PARTITION BY url)
