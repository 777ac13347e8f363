WITH RECURSIVE holders AS (
    SELECT DISTINCT listing_id, host_id FROM listings_raw WHERE listing_id IS NOT NULL AND host_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.host_id, b.host_id AS other FROM holders a JOIN holders b USING (listing_id)
), reachable AS (
    FROM links UNION SELECT reachable.host_id, links.other FROM reachable JOIN links ON links.host_id = reachable.other
), members AS (
    SELECT host_id, min(other) AS group_id FROM reachable GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT host_id) AS group_hosts, count(DISTINCT listing_id) AS group_listings
    FROM members JOIN holders USING (host_id) GROUP BY ALL
) USING (group_id)
