WITH versions (history_name, natural_key, valid_from, valid_to) AS (
    SELECT 'host_history', host_id::TEXT, valid_from, valid_to FROM host_history
    UNION ALL SELECT 'location_history', host_neighbourhood, valid_from, valid_to FROM location_history
    UNION ALL SELECT 'property_history', property_type, valid_from, valid_to FROM property_history
    UNION ALL SELECT 'roomtype_history', room_type, valid_from, valid_to FROM roomtype_history
), counts AS (
    SELECT history_name, natural_key, count(*) AS version_count, count(*) - count(valid_to) AS open_count,
           count(*) - count(valid_from) AS undated_count,
           count(valid_from) - count(DISTINCT valid_from) AS shared_start_count
    FROM versions GROUP BY ALL
), chained AS (
    SELECT *, max(valid_to) OVER (PARTITION BY history_name, natural_key ORDER BY valid_from, valid_to
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM (SELECT DISTINCT * REPLACE (ifnull(valid_to, DATE '9999-12-31') AS valid_to) FROM versions
        WHERE valid_from IS NOT NULL)
)
SELECT counts.*, count(*) FILTER (valid_from < reached) AS overlap_count,
       count(*) FILTER (valid_from > reached) AS gap_count
FROM counts LEFT JOIN chained USING (history_name, natural_key) GROUP BY ALL
HAVING open_count <> 1 OR undated_count + shared_start_count + overlap_count + gap_count > 0
