-- uses: area_earnings, area_figures
SELECT census_table, field, count(*) AS area_count,
       if(count(DISTINCT value) > 1 AND count(DISTINCT revenue) > 1, corr(revenue, value), NULL) AS pearson_corr
FROM area_earnings JOIN area_figures USING (area) WHERE revenue IS NOT NULL GROUP BY ALL
