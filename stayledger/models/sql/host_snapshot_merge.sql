-- uses: dim_hosts
WITH still_open AS (SELECT host_id AS key, valid_from FROM host_history WHERE valid_to IS NULL)
SELECT * REPLACE (ifnull(valid_to, (
    SELECT min(i.snapshot_ts) FROM dim_hosts i
    WHERE i.host_id = h.host_id AND i.snapshot_ts > h.valid_from)) AS valid_to)
FROM host_history h
UNION ALL
SELECT *, snapshot_ts, NULL FROM dim_hosts
WHERE NOT EXISTS (FROM still_open WHERE key = host_id)
   OR EXISTS (FROM still_open WHERE key = host_id AND valid_from < snapshot_ts)
