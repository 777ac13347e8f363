SELECT DISTINCT ON (listing_id, scraped_date)
       listing_id, scraped_date, source_file, price, availability_30, has_availability, host_id
FROM listings_raw
WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL
ORDER BY loaded_at DESC, source_file DESC, price DESC, availability_30 DESC, has_availability DESC, host_id DESC
