WITH RECURSIVE ads AS (
    SELECT * FROM listings WHERE seller_id IS NOT NULL
), contacts AS (
    SELECT seller_id, ['phone', seller_phone] AS contact FROM ads WHERE seller_phone != ''
    UNION
    SELECT seller_id, ['link', seller_link] FROM ads WHERE seller_link != ''
), reach AS (
    SELECT seller_id, seller_id AS reached FROM ads
    UNION
    SELECT reach.seller_id, other.seller_id
    FROM reach
    JOIN contacts AS own ON own.seller_id = reached
    JOIN contacts AS other ON other.contact = own.contact
)
SELECT reach.seller_id, min(reached) AS group_id, count(DISTINCT reached) AS n_sellers,
       count(DISTINCT record_id) AS n_group_ads
FROM reach
JOIN ads ON ads.seller_id = reached
GROUP BY reach.seller_id
