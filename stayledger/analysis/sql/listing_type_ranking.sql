-- uses: fact_listings_monthly_scd
WITH types AS (
    SELECT upper(trim(f.listing_neighbourhood, ' ')) AS listing_neighbourhood, property_type, room_type, accommodates,
           count(*) AS active_rows, avg(stays_in_month) AS avg_stays_active, avg(est_revenue) AS avg_revenue_active
    FROM fact_listings_monthly_scd f
    WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01' AND has_availability GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY listing_neighbourhood
                        ORDER BY round(avg_stays_active, 9) DESC, round(avg_revenue_active, 8) DESC))::INT AS type_rank
FROM types WHERE listing_neighbourhood IS NOT NULL QUALIFY type_rank <= 3
