-- uses: mart_listing_neighbourhood, fact_listings_monthly_scd
WITH leaders AS (
    SELECT upper(listing_neighbourhood) FROM mart_listing_neighbourhood GROUP BY listing_neighbourhood
    ORDER BY avg(avg_est_revenue_active)::DECIMAL(38, 9) DESC NULLS FIRST, listing_neighbourhood LIMIT 5
), types AS (
    SELECT upper(listing_neighbourhood) AS area, property_type, room_type, accommodates,
           (avg(stays_in_month) FILTER (has_availability))::DECIMAL(38, 9) AS stays,
           (avg(est_revenue) FILTER (has_availability))::DECIMAL(38, 9) AS revenue
    FROM fact_listings_monthly_scd WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01' GROUP BY ALL
)
SELECT area AS listing_neighbourhood, property_type, room_type, accommodates,
       round(stays, 2)::DOUBLE AS avg_stays_active, round(revenue, 2)::DOUBLE AS avg_revenue_active
FROM types WHERE area IN (FROM leaders)
QUALIFY rank() OVER (PARTITION BY area ORDER BY stays DESC NULLS FIRST, revenue DESC NULLS FIRST) = 1
