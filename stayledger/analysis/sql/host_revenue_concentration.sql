-- uses: area_earners
WITH differences AS (
    SELECT listing_neighbourhood, fsum(abs(a.revenue - b.revenue)) / 2 AS over_pairs
    FROM area_earners a JOIN area_earners b USING (listing_neighbourhood) GROUP BY ALL
)
SELECT listing_neighbourhood, count(*) AS hosts, sum(revenue) AS total_revenue, sum(revenue_share ** 2) AS hhi,
       sum(revenue_share) FILTER (host_rank <= ceil(area_hosts / 10)) AS top_decile_share,
       over_pairs / (hosts * total_revenue) AS gini
FROM area_earners JOIN differences USING (listing_neighbourhood) GROUP BY listing_neighbourhood, over_pairs
