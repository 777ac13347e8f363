-- uses: dim_location
WITH still_open AS (SELECT host_neighbourhood AS key, valid_from FROM location_history WHERE valid_to IS NULL)
SELECT * REPLACE (ifnull(valid_to, (
    SELECT min(i.snapshot_ts) FROM dim_location i
    WHERE i.host_neighbourhood = h.host_neighbourhood AND i.snapshot_ts > h.valid_from)) AS valid_to)
FROM location_history h
UNION ALL
SELECT *, snapshot_ts, NULL FROM dim_location
WHERE NOT EXISTS (FROM still_open WHERE key = host_neighbourhood)
   OR EXISTS (FROM still_open WHERE key = host_neighbourhood AND valid_from < snapshot_ts)
