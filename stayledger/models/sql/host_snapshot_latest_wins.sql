-- uses: dim_hosts
WITH newest AS (
    SELECT DISTINCT ON (host_id) * FROM dim_hosts WHERE snapshot_ts IS NOT NULL
    ORDER BY snapshot_ts DESC, host_name DESC, host_since DESC, host_is_superhost DESC
), added AS (
    SELECT * FROM newest n
    WHERE NOT EXISTS (FROM host_history h WHERE h.host_id = n.host_id AND h.valid_from >= n.snapshot_ts)
)
SELECT h.* REPLACE (ifnull(h.valid_to, added.snapshot_ts) AS valid_to) FROM host_history h LEFT JOIN added
       USING (host_id)
UNION ALL
SELECT *, snapshot_ts, NULL FROM added
