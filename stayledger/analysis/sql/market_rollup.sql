-- uses: listing_month_latest
SELECT CASE grouping(month_start, listing_neighbourhood, room_type)
           WHEN 0 THEN 'room' WHEN 1 THEN 'area' WHEN 3 THEN 'month' ELSE 'total' END AS level_name,
       month_start, listing_neighbourhood, room_type, count(DISTINCT listing_id) AS listings,
       count(DISTINCT host_id) AS hosts,
       median(price::DOUBLE) FILTER (has_availability) AS median_price, ifnull(sum(est_revenue), 0)::DOUBLE AS revenue
FROM listing_month_latest GROUP BY ROLLUP (month_start, listing_neighbourhood, room_type) HAVING count(*) > 0
