-- One step of the recursion is one month's run, and yields the whole history after it.
WITH RECURSIVE runs AS (
    SELECT month_end, row_number() OVER (ORDER BY month_end) AS run
    FROM (SELECT DISTINCT last_day(scraped_date) AS month_end FROM listings_raw WHERE scraped_date IS NOT NULL)
), incoming AS MATERIALIZED (
    SELECT run, host_id, host_name, host_since, host_is_superhost, max(scraped_date) AS snapshot_ts
    FROM listings_raw JOIN runs ON scraped_date <= month_end WHERE host_id IS NOT NULL GROUP BY ALL
), history AS (
    SELECT *, snapshot_ts AS valid_from, NULL::DATE AS valid_to FROM incoming WHERE run = 1
    UNION ALL (
        SELECT * REPLACE (h.run + 1 AS run, ifnull(h.valid_to, (
            SELECT min(i.snapshot_ts) FROM incoming i
            WHERE i.run = h.run + 1 AND i.host_id = h.host_id AND i.snapshot_ts > h.valid_from)) AS valid_to)
        FROM history h WHERE h.run < (SELECT max(run) FROM runs)
        UNION ALL
        SELECT i.*, i.snapshot_ts, NULL
        FROM incoming i
        LEFT JOIN (SELECT host_id, min(valid_from) AS since FROM history WHERE valid_to IS NULL GROUP BY ALL)
            USING (host_id)
        WHERE i.run = (SELECT max(run) + 1 FROM history) AND (since IS NULL OR i.snapshot_ts > since)
    )
)
SELECT * EXCLUDE (run) FROM history WHERE run = (SELECT max(run) FROM runs)
