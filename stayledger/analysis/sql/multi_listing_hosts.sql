SELECT host_id, count(DISTINCT listing_id) AS n_listings, count(DISTINCT upper(listing_neighbourhood)) AS n_lgas
FROM listings_raw GROUP BY host_id HAVING n_listings > 1
