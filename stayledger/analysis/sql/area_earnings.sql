-- uses: listing_month_latest
SELECT listing_neighbourhood AS area, count(DISTINCT listing_id) AS listings,
       avg(est_revenue) FILTER (has_availability) AS revenue
FROM listing_month_latest
WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01' AND area IS NOT NULL GROUP BY area
