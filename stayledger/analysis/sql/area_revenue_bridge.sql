-- uses: listing_month_latest
WITH later AS (
    SELECT [listing_neighbourhood] AS area, * EXCLUDE (listing_neighbourhood)
    FROM listing_month_latest WHERE has_availability AND price IS NOT NULL
), earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM later)
SELECT area[1] AS listing_neighbourhood, month_start,
       ifnull(sum(earlier.est_revenue), 0)::DOUBLE AS previous_revenue,
       ifnull(-sum(earlier.est_revenue) FILTER (later.price IS NULL), 0)::DOUBLE AS exited,
       ifnull(sum(later.est_revenue) FILTER (earlier.price IS NULL), 0)::DOUBLE AS entered,
       ifnull(sum(later.price * earlier.stays_in_month - earlier.est_revenue), 0)::DOUBLE AS price_effect,
       ifnull(sum(later.est_revenue - later.price * earlier.stays_in_month), 0)::DOUBLE AS stays_effect,
       ifnull(sum(later.est_revenue), 0)::DOUBLE AS revenue
FROM later FULL JOIN earlier USING (listing_id, area, month_start)
WHERE month_start > (SELECT min(month_start) FROM listing_month_latest)
  AND month_start <= (SELECT max(month_start) FROM listing_month_latest)
GROUP BY ALL
