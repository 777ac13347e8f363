-- uses: dim_hosts
SELECT host_id, count(*) AS profile_count, count(DISTINCT [host_name]) > 1 AS name_differs,
       count(DISTINCT [host_since]) > 1 AS since_differs, count(DISTINCT [host_is_superhost]) > 1 AS superhost_differs
FROM dim_hosts GROUP BY host_id HAVING profile_count > 1
