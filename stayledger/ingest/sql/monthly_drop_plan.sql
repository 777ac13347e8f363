-- uses: deliveries
WITH ordered AS (
    SELECT *, if(is_monthly, path[-8:-5], NULL)::INT AS drop_year,
           if(is_monthly, path[-11:-10], NULL)::INT AS drop_month,
           if(is_monthly, row_number() OVER (ORDER BY drop_year, drop_month, path, arrived_at, file_id), NULL)::INT
               AS load_order,
           (SELECT count(*) FROM listings_raw WHERE source_file = path) AS stored_rows
    FROM deliveries
)
SELECT file_id, path,
       CASE WHEN NOT is_monthly THEN 'ignore'
            WHEN line_count = 0 THEN 'empty'
            WHEN stored_rows > 0 OR EXISTS (
                FROM ordered e WHERE e.path = d.path AND e.load_order < d.load_order
                    AND e.line_count > 0) THEN 'replace'
            ELSE 'load' END AS action,
       drop_year, drop_month, load_order, line_count, stored_rows
FROM ordered d
