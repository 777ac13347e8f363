-- uses: line_cells
SELECT file_id, path, cells['neighbourhood_cleansed'] AS other_heading,
       cells['listing_id']::BIGINT AS listing_id,
       cells['scrape_id']::BIGINT AS scrape_id,
       cells['scraped_date']::DATE AS scraped_date,
       cells['host_id']::BIGINT AS host_id,
       cells['host_name']::STRING AS host_name,
       cells['host_since']::DATE AS host_since,
       cells['host_is_superhost']::BOOLEAN AS host_is_superhost,
       cells['host_neighbourhood']::STRING AS host_neighbourhood,
       cells['listing_neighbourhood']::STRING AS listing_neighbourhood,
       cells['property_type']::STRING AS property_type,
       cells['room_type']::STRING AS room_type,
       cells['accommodates']::INT AS accommodates,
       cells['price']::DECIMAL(18,2) AS price,
       cells['has_availability']::BOOLEAN AS has_availability,
       cells['availability_30']::INT AS availability_30,
       cells['number_of_reviews']::INT AS number_of_reviews,
       cells['review_scores_rating']::DOUBLE AS review_scores_rating,
       cells['review_scores_accuracy']::DOUBLE AS review_scores_accuracy,
       cells['review_scores_cleanliness']::DOUBLE AS review_scores_cleanliness,
       cells['review_scores_checkin']::DOUBLE AS review_scores_checkin,
       cells['review_scores_communication']::DOUBLE AS review_scores_communication,
       cells['review_scores_value']::DOUBLE AS review_scores_value
FROM (SELECT file_id, map_from_entries(list((column_name, value))) AS cells FROM line_cells GROUP BY file_id, line_id)
JOIN drop_files USING (file_id)
