-- uses: listing_month_latest
WITH months AS (
    SELECT host_id, month_start, count(*) AS listings, count(*) FILTER (has_availability) AS active_listings,
           count(DISTINCT listing_neighbourhood) AS areas, ifnull(sum(est_revenue), 0) AS earned
    FROM listing_month_latest WHERE host_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (earned), earned::DOUBLE AS revenue,
       (sum(earned) OVER (PARTITION BY host_id ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING))::DOUBLE
           AS revenue_12m
FROM months
