-- uses: fact_listings_monthly
SELECT f.*, lga_name
FROM fact_listings_monthly f
JOIN location_history h ON lower(h.host_neighbourhood) = lower(trim(f.host_neighbourhood, ' ')) AND lga_name IS NOT NULL
