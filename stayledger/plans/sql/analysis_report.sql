-- uses: top_bottom_lga_demographics, age_revenue_points, age_revenue_correlation, best_listing_type
-- uses: multi_listing_hosts, multi_listing_host_split, single_listing_hosts, mortgage_coverage
SELECT * FROM (
    SELECT 'top_bottom_lga_demographics', count(*) FROM top_bottom_lga_demographics
    UNION ALL SELECT 'age_revenue_points', count(*) FROM age_revenue_points
    UNION ALL SELECT 'age_revenue_correlation', count(*) FROM age_revenue_correlation
    UNION ALL SELECT 'best_listing_type', count(*) FROM best_listing_type
    UNION ALL SELECT 'multi_listing_hosts', count(*) FROM multi_listing_hosts
    UNION ALL SELECT 'multi_listing_host_split', count(*) FROM multi_listing_host_split
    UNION ALL SELECT 'single_listing_hosts', count(*) FROM single_listing_hosts
    UNION ALL SELECT 'mortgage_coverage', count(*) FROM mortgage_coverage
) counts (analysis_name, row_count)
