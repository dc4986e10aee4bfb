SELECT record_id, first(price ORDER BY scraped_at DESC, row_id DESC) AS latest_price,
       min(price) AS lowest_price, max(price) AS highest_price,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM staged_records
WHERE price IS NOT NULL AND record_id NOT IN ('', 'None', 'nan')
GROUP BY record_id
