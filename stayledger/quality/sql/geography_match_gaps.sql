WITH places AS (
    SELECT column_name, place_name, count(*) AS row_count, count(DISTINCT listing_id) AS listing_count
    FROM listings_raw UNPIVOT (place_name FOR column_name IN (host_neighbourhood, listing_neighbourhood)) GROUP BY ALL
), lgas AS (
    SELECT places.*, if(column_name = 'host_neighbourhood', lga_name, place_name) AS lga
    FROM places LEFT JOIN lga_suburb_raw ON lower(suburb_name) = lower(place_name)
)
SELECT column_name, place_name,
       CASE WHEN count(lga) = 0 THEN 'suburb' WHEN count(code.lga_code) = 0 THEN 'code' ELSE 'census' END
           AS failed_step,
       row_count, listing_count
FROM lgas
LEFT JOIN lga_code_raw code ON lower(code.lga_name) = lower(lga)
LEFT JOIN census_g02_raw census ON ltrim(census.lga_code, 'LGA') = code.lga_code
GROUP BY ALL HAVING count(census.lga_code) = 0
