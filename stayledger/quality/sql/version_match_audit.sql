-- uses: fact_listings_monthly_scd
WITH versions (surrogate_key, sk, valid_from, valid_to) AS (
    SELECT 'host_sk', host_sk, valid_from, valid_to FROM dim_host_scd
    UNION ALL SELECT 'location_sk', location_sk, valid_from, valid_to FROM dim_location_scd
    UNION ALL SELECT 'property_sk', property_sk, valid_from, valid_to FROM dim_property_scd
    UNION ALL SELECT 'roomtype_sk', roomtype_sk, valid_from, valid_to FROM dim_roomtype_scd
), pointers AS (
    SELECT month_start, unnest(['host_sk', 'location_sk', 'property_sk', 'roomtype_sk']) AS surrogate_key,
           unnest([host_sk, location_sk, property_sk, roomtype_sk]) AS sk,
           unnest([host_id::TEXT, host_neighbourhood, property_type, room_type]) AS natural_key
    FROM fact_listings_monthly_scd
), judged AS (
    SELECT *, EXISTS (FROM versions v WHERE v.surrogate_key = p.surrogate_key AND v.sk = p.sk
                                        AND valid_from <= month_start AND month_start < valid_to) AS in_force
    FROM pointers p
)
SELECT surrogate_key, month_start, count(*) FILTER (in_force) AS in_force_rows,
       count(sk) FILTER (NOT in_force) AS fallback_rows, count(natural_key) - count(sk) AS unknown_key_rows,
       count(*) - count(natural_key) AS keyless_rows
FROM judged GROUP BY ALL
