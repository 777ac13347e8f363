-- uses: delivered_rows
-- The rows of the last delivery that yields any, for every path that the monthly load takes.
SELECT r.* EXCLUDE (file_id, path, other_heading)
           REPLACE (if('listing_neighbourhood' IN names, listing_neighbourhood, other_heading)
               AS listing_neighbourhood),
       r.path AS source_file
FROM delivered_rows r JOIN deliveries d ON d.file_id = r.file_id WHERE is_monthly
QUALIFY rank() OVER (PARTITION BY r.path ORDER BY arrived_at DESC, r.file_id DESC) = 1
