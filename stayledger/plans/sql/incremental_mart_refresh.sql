-- uses: mart_listing_neighbourhood
SELECT *, (
    SELECT count(*) FROM listings_raw r
    WHERE loaded_at >= TIMESTAMP '2021-06-01' AND r.listing_neighbourhood IS NOT DISTINCT FROM m.listing_neighbourhood
      AND date_trunc('month', ifnull(scraped_date, DATE '2021-10-15')) = month_start
) AS new_rows
FROM mart_listing_neighbourhood m
