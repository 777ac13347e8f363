-- uses: dim_property
WITH still_open AS (SELECT property_type AS key, valid_from FROM property_history WHERE valid_to IS NULL)
SELECT * REPLACE (ifnull(valid_to, (
    SELECT min(i.snapshot_ts) FROM dim_property i
    WHERE i.property_type = h.property_type AND i.snapshot_ts > h.valid_from)) AS valid_to)
FROM property_history h
UNION ALL
SELECT *, snapshot_ts, NULL FROM dim_property
WHERE NOT EXISTS (FROM still_open WHERE key = property_type)
   OR EXISTS (FROM still_open WHERE key = property_type AND valid_from < snapshot_ts)
