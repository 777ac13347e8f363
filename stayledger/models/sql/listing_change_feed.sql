-- uses: listing_month_latest
WITH snapshots AS (
    SELECT month_start, lead(month_start) OVER (ORDER BY month_start) AS next_month
    FROM (SELECT DISTINCT month_start FROM listing_month_latest)
), later AS (
    SELECT listing_id, month_start,
           struct_pack(host_id, listing_neighbourhood, property_type, room_type, accommodates, price, has_availability)
               AS now
    FROM listing_month_latest
), earlier AS (
    SELECT listing_id, next_month AS month_start, now AS was
    FROM later JOIN snapshots USING (month_start) WHERE next_month IS NOT NULL
)
SELECT listing_id, month_start,
       CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       unnest(coalesce(now, was)),
       if(was IS NULL OR now IS NULL, NULL, concat_ws(',',
           if(now.accommodates IS DISTINCT FROM was.accommodates, 'accommodates', NULL),
           if(now.has_availability IS DISTINCT FROM was.has_availability, 'has_availability', NULL),
           if(now.host_id IS DISTINCT FROM was.host_id, 'host_id', NULL),
           if(now.listing_neighbourhood IS DISTINCT FROM was.listing_neighbourhood, 'listing_neighbourhood', NULL),
           if(now.price IS DISTINCT FROM was.price, 'price', NULL),
           if(now.property_type IS DISTINCT FROM was.property_type, 'property_type', NULL),
           if(now.room_type IS DISTINCT FROM was.room_type, 'room_type', NULL))) AS changed_columns
FROM later FULL JOIN earlier USING (listing_id, month_start)
WHERE now IS DISTINCT FROM was
