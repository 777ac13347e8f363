-- uses: area_earners
SELECT listing_neighbourhood, host_rank, host_id, listings, revenue, revenue_share FROM area_earners
WHERE host_rank <= 10
