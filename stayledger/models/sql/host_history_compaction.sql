WITH versions AS (
    SELECT DISTINCT ON (host_id, valid_from)
           host_id, host_name, host_since, host_is_superhost, valid_from, ifnull(valid_to, DATE '9999-12-31') AS ends
    FROM host_history WHERE valid_from IS NOT NULL
    ORDER BY host_name DESC, host_since DESC, host_is_superhost DESC, ends DESC
), marked AS (
    SELECT *, lag((host_name, host_since, host_is_superhost, ends)) OVER (PARTITION BY host_id ORDER BY valid_from)
              IS DISTINCT FROM (host_name, host_since, host_is_superhost, valid_from) AS is_break
    FROM versions
)
SELECT host_id, host_name, host_since, host_is_superhost, min(v.valid_from) AS valid_from,
       last(ends ORDER BY v.valid_from) AS valid_to, count(*) AS version_count
FROM (SELECT *, sum(is_break::INT) OVER (PARTITION BY host_id ORDER BY valid_from) AS run FROM marked) v
GROUP BY host_id, host_name, host_since, host_is_superhost, run
