SELECT DISTINCT record_id
FROM listings
WHERE record_id IS NOT NULL
