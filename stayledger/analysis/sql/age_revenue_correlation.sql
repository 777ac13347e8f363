-- uses: age_revenue_points
SELECT count(*) AS n_neighbourhoods,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, round(corr(y, x), 4), NULL) AS pearson_corr,
       if(count(DISTINCT x) > 1, round(regr_slope(y, x), 4), NULL) AS slope_rev_per_year,
       if(count(DISTINCT x) > 1, round(regr_intercept(y, x), 2), NULL) AS intercept
FROM (SELECT median_age AS x, avg_rev_active AS y FROM age_revenue_points)
