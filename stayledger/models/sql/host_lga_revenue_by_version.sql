-- uses: fact_listings_monthly_scd, dim_location_scd
SELECT lga_name AS host_neighbourhood_lga, month_start, count(DISTINCT host_id) AS distinct_hosts,
       round(avg(if(has_availability, est_revenue, NULL))::DECIMAL(38, 9), 2)::DOUBLE AS avg_est_revenue_active,
       round((sum(est_revenue) / nullif(distinct_hosts, 0))::DECIMAL(38, 9), 2)::DOUBLE AS est_revenue_per_host
FROM fact_listings_monthly_scd
JOIN (SELECT DISTINCT location_sk, lga_name FROM dim_location_scd WHERE lga_name IS NOT NULL) USING (location_sk)
GROUP BY lga_name, month_start
