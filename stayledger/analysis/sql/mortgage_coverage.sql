-- uses: fact_listings_monthly, census_records
WITH hosts AS (
    SELECT host_id, upper(listing_neighbourhood) AS area, count(DISTINCT listing_id) AS listings,
           sum(est_revenue) AS earned
    FROM fact_listings_monthly WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01' GROUP BY ALL
), cases AS (
    SELECT hosts.*, 12 * figures['Median_mortgage_repay_monthly']::DECIMAL(24, 4) AS owed
    FROM hosts JOIN lga_code_raw ON upper(lga_name) = area JOIN census_records USING (lga_code)
    WHERE host_id IS NOT NULL AND listings = 1 AND census_table = 'g02' AND owed IS NOT NULL
)
SELECT area AS lga_name, count(DISTINCT host_id) AS total_hosts,
       count(*) FILTER (earned >= owed) AS hosts_covering_mortgage,
       round((100 * hosts_covering_mortgage / total_hosts)::DECIMAL(38, 9), 2)::DOUBLE AS pct_hosts_covering,
       round(avg(earned)::DECIMAL(38, 9))::DOUBLE AS avg_host_revenue,
       round(avg(owed)::DECIMAL(38, 9))::DOUBLE AS avg_annual_mortgage
FROM cases GROUP BY area
