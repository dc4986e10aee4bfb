WITH RECURSIVE ads AS (
    SELECT * FROM listings WHERE record_id IS NOT NULL
), marks AS (
    SELECT *
    FROM (
        SELECT record_id, [ad_img] AS mark FROM ads WHERE ad_img != ''
        UNION
        SELECT record_id, [seller_id, source_id] FROM ads WHERE seller_id != '' AND source_id != ''
    )
    QUALIFY count(*) OVER (PARTITION BY mark) <= 20
), reach AS (
    SELECT record_id, record_id AS reached FROM ads
    UNION
    SELECT reach.record_id, other.record_id
    FROM reach
    JOIN marks AS own ON own.record_id = reached
    JOIN marks AS other ON other.mark = own.mark
)
SELECT record_id, min(reached) AS vehicle_id, count(*) AS n_ads
FROM reach
GROUP BY record_id
