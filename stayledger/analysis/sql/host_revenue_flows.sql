-- uses: fact_listings_monthly
WITH homes AS (
    SELECT lower(trim(suburb_name, ' ')) AS place, list(DISTINCT upper(trim(lga_name, ' '))) AS lgas
    FROM lga_suburb_raw WHERE lga_name IS NOT NULL GROUP BY ALL
), parts AS (
    SELECT upper(trim(listing_neighbourhood, ' ')) AS listing_lga, unnest(ifnull(lgas, [NULL])) AS host_lga,
           ifnull(est_revenue, 0) AS whole, ifnull(len(lgas), 1) AS ways
    FROM fact_listings_monthly LEFT JOIN homes ON place = lower(trim(host_neighbourhood, ' '))
    WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01'
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY listing_lga), 0) AS revenue_share,
       listing_lga = host_lga AS is_local
FROM (
    SELECT listing_lga, host_lga, sum(part) AS revenue
    FROM (SELECT listing_lga, host_lga, sum(whole) / ways AS part FROM parts GROUP BY listing_lga, host_lga, ways)
    GROUP BY ALL
)
