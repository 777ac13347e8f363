-- uses: area_figures
SELECT area,
       max(value) FILTER (census_table = 'g01' AND field = 'Total_persons_P') AS residents,
       max(value) FILTER (census_table = 'g01' AND field = 'Age_25_34_yr_P') AS young_adults,
       max(value) FILTER (census_table = 'g02' AND field = 'Median_age_persons') AS median_age,
       max(value) FILTER (census_table = 'g02' AND field = 'Average_household_size') AS household_size,
       max(value) FILTER (census_table = 'g02' AND field = 'Median_mortgage_repay_monthly') AS mortgage
FROM area_figures GROUP BY area
