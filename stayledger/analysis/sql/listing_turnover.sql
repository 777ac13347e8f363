-- uses: listing_month_latest
SELECT listing_neighbourhood, month_start, count(*) AS listings,
       count(*) FILTER (month_start = list_min(seen)) AS new_listings,
       count(*) FILTER ((month_start - INTERVAL 1 MONTH)::DATE IN seen) AS continuing_listings,
       listings - new_listings - continuing_listings AS returning_listings,
       if(month_start < (SELECT max(month_start) FROM listing_month_latest),
          count(*) FILTER ((month_start + INTERVAL 1 MONTH)::DATE NOT IN seen), NULL) AS leaving_listings
FROM (SELECT *, list(month_start) OVER (PARTITION BY listing_id) AS seen FROM listing_month_latest)
GROUP BY listing_neighbourhood, month_start
