-- uses: mart_listing_neighbourhood, census_records
SELECT listing_neighbourhood, lga_code, figures['Median_age_persons'] AS median_age, avg_rev_active
FROM (SELECT listing_neighbourhood, avg(avg_est_revenue_active) AS avg_rev_active FROM mart_listing_neighbourhood
    GROUP BY ALL)
JOIN lga_suburb_raw suburb ON lower(suburb_name) = lower(listing_neighbourhood)
JOIN lga_code_raw code ON upper(code.lga_name) = upper(suburb.lga_name)
JOIN census_records USING (lga_code)
WHERE census_table = 'g02' AND median_age + avg_rev_active IS NOT NULL
