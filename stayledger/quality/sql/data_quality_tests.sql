-- uses: listings_clean, dim_hosts, dim_location, dim_property, dim_roomtype
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'listings_clean', 'listing_id', 'not_null', count(*) - count(listing_id) FROM listings_clean
    UNION ALL SELECT 'dim_hosts', 'host_id', 'not_null', count(*) - count(host_id) FROM dim_hosts
    UNION ALL SELECT 'dim_hosts', 'host_id', 'unique', count(*)
        FROM (SELECT 1 FROM dim_hosts GROUP BY host_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_location', 'host_neighbourhood', 'not_null', count(*) - count(host_neighbourhood)
        FROM dim_location
    UNION ALL SELECT 'dim_property', 'property_type', 'not_null', count(*) - count(property_type) FROM dim_property
    UNION ALL SELECT 'dim_roomtype', 'room_type', 'not_null', count(*) - count(room_type) FROM dim_roomtype
) tests (model_name, column_name, test_name, failures)
