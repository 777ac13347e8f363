-- uses: listing_month_latest
SELECT listing_neighbourhood, host_id, count(DISTINCT listing_id) AS listings, sum(est_revenue)::DOUBLE AS revenue,
       sum(est_revenue) / sum(sum(est_revenue)) OVER area AS revenue_share, count(*) OVER area AS area_hosts,
       (row_number() OVER (area ORDER BY sum(est_revenue) DESC, host_id))::INT AS host_rank
FROM listing_month_latest
WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01' AND host_id IS NOT NULL
    AND listing_neighbourhood IS NOT NULL
GROUP BY listing_neighbourhood, host_id HAVING sum(est_revenue) > 0
WINDOW area AS (PARTITION BY listing_neighbourhood)
