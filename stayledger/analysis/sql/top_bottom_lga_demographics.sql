-- uses: mart_host_neighbourhood, census_records
WITH means AS (
    SELECT host_neighbourhood_lga AS name, avg(avg_est_revenue_active::DECIMAL(38, 2))::DECIMAL(38, 9) AS mean
    FROM mart_host_neighbourhood WHERE month_start BETWEEN DATE '2020-05-01' AND DATE '2021-04-01' GROUP BY ALL
), extremes AS (
    SELECT *, rank() OVER (ORDER BY mean DESC NULLS FIRST) <= 3 AS is_top FROM means
    QUALIFY is_top OR rank() OVER (ORDER BY mean NULLS LAST) <= 3
)
SELECT if(is_top, 'Top 3', 'Bottom 3') AS performance_group, name AS lga_name,
       round(mean, 2)::DOUBLE AS avg_revenue_per_active,
       round(medians.figures['Median_age_persons']::DECIMAL(38, 9), 1)::DOUBLE AS median_age,
       round(people.figures['Age_25_34_yr_P']::DECIMAL(38, 9), 1)::DOUBLE AS pct_age_25_34,
       round(medians.figures['Average_household_size']::DECIMAL(38, 9), 2)::DOUBLE AS avg_household_size
FROM extremes
LEFT JOIN lga_code_raw code ON upper(code.lga_name) = upper(name)
LEFT JOIN census_records people ON people.lga_code = code.lga_code AND people.census_table = 'g01'
LEFT JOIN census_records medians ON medians.lga_code = code.lga_code AND medians.census_table = 'g02'
