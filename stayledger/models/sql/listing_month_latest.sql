WITH sightings AS (
    SELECT listing_id, date_trunc('month', scraped_date)::DATE AS month_start, scraped_date, loaded_at, price,
           availability_30, has_availability, host_id, host_is_superhost,
           upper(trim(listing_neighbourhood, ' ')) AS listing_neighbourhood,
           lower(trim(property_type, ' ')) AS property_type, lower(trim(room_type, ' ')) AS room_type,
           accommodates, number_of_reviews, if(isnan(review_scores_rating), NULL, review_scores_rating) AS rating
    FROM listings_raw
    WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL
)
SELECT * EXCLUDE (loaded_at) RENAME (rating AS review_scores_rating),
       30 - ifnull(availability_30, 0) AS stays_in_month,
       if(has_availability, price::DECIMAL(27, 2) * stays_in_month, 0)::DECIMAL(29, 2) AS est_revenue,
       count(*) OVER (PARTITION BY listing_id, month_start) AS source_rows
FROM sightings
QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_id, month_start
    ORDER BY scraped_date DESC, loaded_at DESC, price DESC, availability_30 DESC, has_availability DESC, host_id DESC,
             host_is_superhost DESC, listing_neighbourhood DESC, property_type DESC, room_type DESC,
             accommodates DESC, number_of_reviews DESC, rating DESC)
