-- uses: bronze_listings, bronze_lga_suburbs
-- uses: listings_clean, fact_listings_monthly, dim_hosts, dim_location, dim_property, dim_roomtype
-- uses: dim_host_scd, dim_location_scd, dim_property_scd, dim_roomtype_scd, fact_listings_monthly_scd
-- uses: mart_listing_neighbourhood, mart_property_type, mart_host_neighbourhood
SELECT * FROM (
    SELECT 'bronze_listings', 'bronze', count(*) FROM bronze_listings
    UNION ALL SELECT 'bronze_lga_suburbs', 'bronze', count(*) FROM bronze_lga_suburbs
    UNION ALL SELECT 'bronze_census_g01', 'bronze', count(*) FROM census_g01_raw
    UNION ALL SELECT 'bronze_census_g02', 'bronze', count(*) FROM census_g02_raw
    UNION ALL SELECT 'bronze_lga_codes', 'bronze', count(*) FROM lga_code_raw
    UNION ALL SELECT 'listings_clean', 'silver', count(*) FROM listings_clean
    UNION ALL SELECT 'fact_listings_monthly', 'silver', count(*) FROM fact_listings_monthly
    UNION ALL SELECT 'dim_hosts', 'silver', count(*) FROM dim_hosts
    UNION ALL SELECT 'dim_location', 'silver', count(*) FROM dim_location
    UNION ALL SELECT 'dim_property', 'silver', count(*) FROM dim_property
    UNION ALL SELECT 'dim_roomtype', 'silver', count(*) FROM dim_roomtype
    UNION ALL SELECT 'dim_host_scd', 'gold', count(*) FROM dim_host_scd
    UNION ALL SELECT 'dim_location_scd', 'gold', count(*) FROM dim_location_scd
    UNION ALL SELECT 'dim_property_scd', 'gold', count(*) FROM dim_property_scd
    UNION ALL SELECT 'dim_roomtype_scd', 'gold', count(*) FROM dim_roomtype_scd
    UNION ALL SELECT 'fact_listings_monthly_scd', 'gold', count(*) FROM fact_listings_monthly_scd
    UNION ALL SELECT 'mart_listing_neighbourhood', 'gold', count(*) FROM mart_listing_neighbourhood
    UNION ALL SELECT 'mart_property_type', 'gold', count(*) FROM mart_property_type
    UNION ALL SELECT 'mart_host_neighbourhood', 'gold', count(*) FROM mart_host_neighbourhood
) counts (model_name, layer, row_count)
