-- uses: deliveries
WITH headers AS (
    SELECT *, 'neighbourhood_cleansed' IN names AND 'listing_neighbourhood' NOT IN names AS is_renamed,
           (SELECT list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (source_file, loaded_at) FROM listings_raw))
               AS expected
    FROM deliveries WHERE regexp_matches(header, '\S')
)
SELECT file_id, path, column_name,
       CASE WHEN is_renamed AND column_name = 'neighbourhood_cleansed' THEN 'renamed'
            WHEN column_name IN names THEN 'unknown' ELSE 'missing' END AS finding, line_count
FROM (SELECT *, unnest(list_distinct(names || expected)) AS column_name FROM headers)
WHERE column_name <> '' AND (column_name IN names) <> (column_name IN expected)
  AND NOT (is_renamed AND column_name = 'listing_neighbourhood')
