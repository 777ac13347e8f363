-- uses: dim_roomtype
WITH still_open AS (SELECT room_type AS key, valid_from FROM roomtype_history WHERE valid_to IS NULL)
SELECT * REPLACE (ifnull(valid_to, (
    SELECT min(i.snapshot_ts) FROM dim_roomtype i
    WHERE i.room_type = h.room_type AND i.snapshot_ts > h.valid_from)) AS valid_to)
FROM roomtype_history h
UNION ALL
SELECT *, snapshot_ts, NULL FROM dim_roomtype
WHERE NOT EXISTS (FROM still_open WHERE key = room_type)
   OR EXISTS (FROM still_open WHERE key = room_type AND valid_from < snapshot_ts)
