-- uses: listing_month_latest
WITH offers AS (
    SELECT * FROM listing_month_latest WHERE has_availability AND price > 0
), closest AS (
    SELECT own.listing_id, month_start, rival.listing_id AS rival_id, rival.price, rival.stays_in_month,
           rival.est_revenue,
           row_number() OVER (PARTITION BY own.listing_id, month_start
                              ORDER BY abs(rival.price - own.price), rival.listing_id) AS place
    FROM offers own JOIN offers rival USING (month_start, listing_neighbourhood, room_type, accommodates)
    WHERE own.host_id <> rival.host_id
    QUALIFY place <= 5
)
SELECT listing_id, month_start, own.price, own.stays_in_month, own.est_revenue,
       count(rival_id)::INTEGER AS comparable_count, arg_min(rival_id, place) AS nearest_listing_id,
       avg(closest.price) AS comparable_price, avg(closest.stays_in_month) AS comparable_stays,
       avg(closest.est_revenue) AS comparable_revenue
FROM offers own LEFT JOIN closest USING (listing_id, month_start)
GROUP BY ALL
