-- uses: monthly_rows
WITH stored AS (
    SELECT source_file AS path, [listing_id::TEXT, scraped_date::TEXT] AS sighting,
           list_sort(list(replace(to_json(r), ':NaN', ':null'))) AS content
    FROM (SELECT * EXCLUDE (loaded_at) FROM listings_raw SEMI JOIN monthly_rows USING (source_file)) r GROUP BY ALL
), delivered AS (
    SELECT source_file AS path, [listing_id::TEXT, scraped_date::TEXT] AS sighting,
           list_sort(list(to_json(r)::TEXT)) AS content
    FROM (FROM monthly_rows SEMI JOIN listings_raw USING (source_file)) r GROUP BY ALL
)
SELECT path, count(*) - count(stored.content) AS added, count(*) - count(delivered.content) AS removed,
       count(*) FILTER (stored.content <> delivered.content) AS changed,
       count(*) FILTER (stored.content = delivered.content) AS same
FROM stored FULL JOIN delivered USING (path, sighting) GROUP BY path
