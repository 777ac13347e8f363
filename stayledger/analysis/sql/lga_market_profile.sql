-- uses: area_earnings, area_demographics
SELECT area AS lga_name, listings, revenue AS avg_revenue_active,
       if(revenue IS NULL, NULL, rank() OVER (ORDER BY round(revenue, 8) DESC))::INT AS revenue_rank, residents,
       median_age,
       100 * young_adults / nullif(residents, 0) AS pct_age_25_34,
       1000 * listings / nullif(residents, 0) AS listings_per_1000
FROM area_earnings LEFT JOIN area_demographics USING (area)
