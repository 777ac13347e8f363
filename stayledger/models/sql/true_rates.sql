-- uses: fact_listings_monthly_scd, dim_host_scd
-- The true rates per area (by_area) and per listing type.
WITH months AS (
    SELECT grouping(listing_neighbourhood) = 0 AS by_area,
           listing_neighbourhood, property_type, room_type, accommodates, month_start,
           count(*) AS total_listings, count(*) FILTER (has_availability) AS active_listings,
           100 * active_listings / total_listings AS active_listings_rate, count(DISTINCT host_id) AS distinct_hosts,
           100 * count(DISTINCT host_id) FILTER (is_superhost) / nullif(distinct_hosts, 0) AS superhost_rate
    FROM (SELECT *, host_sk IN (SELECT host_sk FROM dim_host_scd WHERE host_is_superhost) AS is_superhost
          FROM fact_listings_monthly_scd)
    GROUP BY month_start, GROUPING SETS ((listing_neighbourhood), (property_type, room_type, accommodates))
)
SELECT *, 100 * active_listings / nullif(max(active_listings) OVER month_before, 0) - 100 AS pct_change_active,
       100 * (total_listings - active_listings) / nullif(max(total_listings - active_listings) OVER month_before,
       0) - 100
           AS pct_change_inactive
FROM months
WINDOW month_before AS (PARTITION BY by_area, listing_neighbourhood, property_type, room_type, accommodates
                        ORDER BY month_start RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
