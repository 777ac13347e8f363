-- uses: listing_month_latest
WITH sides AS (
    SELECT listing_neighbourhood, room_type, host_is_superhost, count(*) AS listing_months,
           count(DISTINCT host_id) AS hosts,
           median(price::DOUBLE) AS median_price, avg(stays_in_month) AS avg_stays,
           avg(review_scores_rating) AS avg_rating,
           avg(est_revenue) AS avg_revenue
    FROM listing_month_latest
    WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01' AND has_availability
        AND host_is_superhost IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, own.avg_revenue / nullif(other.avg_revenue, 0) AS revenue_ratio
FROM sides own LEFT JOIN sides other
    ON NOT other.host_is_superhost AND own.room_type IS NOT DISTINCT FROM other.room_type
    AND own.listing_neighbourhood IS NOT DISTINCT FROM other.listing_neighbourhood
