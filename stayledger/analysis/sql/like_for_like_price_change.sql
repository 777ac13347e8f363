-- uses: listing_month_latest
WITH offers AS (FROM listing_month_latest WHERE has_availability AND price > 0)
SELECT later.listing_neighbourhood, later.month_start, count(*) AS pair_count,
       count(*) FILTER (later.price > earlier.price) AS raised_count,
       count(*) FILTER (later.price < earlier.price) AS cut_count,
       geomean(later.price / earlier.price) AS price_ratio
FROM offers later
JOIN offers earlier ON earlier.listing_id = later.listing_id
    AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
GROUP BY ALL
