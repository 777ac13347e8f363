-- uses: host_snapshot_merge, location_snapshot_merge, property_snapshot_merge, roomtype_snapshot_merge
WITH stored (history_name, total, closed) AS (
    SELECT 'host_history', count(*), count(valid_to) FROM host_history
    UNION ALL SELECT 'location_history', count(*), count(valid_to) FROM location_history
    UNION ALL SELECT 'property_history', count(*), count(valid_to) FROM property_history
    UNION ALL SELECT 'roomtype_history', count(*), count(valid_to) FROM roomtype_history
), merged (history_name, total, closed) AS (
    SELECT 'host_history', count(*), count(valid_to) FROM host_snapshot_merge
    UNION ALL SELECT 'location_history', count(*), count(valid_to) FROM location_snapshot_merge
    UNION ALL SELECT 'property_history', count(*), count(valid_to) FROM property_snapshot_merge
    UNION ALL SELECT 'roomtype_history', count(*), count(valid_to) FROM roomtype_snapshot_merge
)
SELECT history_name, stored.total AS stored_rows, merged.closed - stored.closed AS closed_rows,
       merged.total - stored.total AS added_rows, merged.total - merged.closed AS open_rows, merged.total AS total_rows
FROM stored JOIN merged USING (history_name)
