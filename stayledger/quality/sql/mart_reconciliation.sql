-- uses: fact_listings_monthly, mart_listing_neighbourhood, fact_location_pairs
WITH marked AS (
    SELECT *, lower(trim(host_neighbourhood, ' '))
              IN (SELECT lower(host_neighbourhood) FROM location_history WHERE lga_name IS NOT NULL) AS is_paired
    FROM fact_listings_monthly
)
SELECT month_start, count(*) AS fact_rows, count(DISTINCT listing_id) AS distinct_listings,
       (SELECT sum(total_listings) FROM mart_listing_neighbourhood m WHERE m.month_start = f.month_start)::BIGINT
           AS area_mart_rows,
       (SELECT count(*) FROM fact_location_pairs p WHERE p.month_start = f.month_start) AS host_mart_pairs,
       count(*) FILTER (is_paired IS NOT TRUE) AS host_mart_lost_rows,
       ifnull(sum(est_revenue), 0)::DOUBLE AS fact_revenue,
       (SELECT ifnull(sum(p.est_revenue), 0) FROM fact_location_pairs p WHERE p.month_start = f.month_start)::DOUBLE
           AS host_mart_revenue
FROM marked f GROUP BY month_start
