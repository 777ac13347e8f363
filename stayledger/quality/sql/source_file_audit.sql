WITH sightings AS (
    SELECT source_file, listing_id, scraped_date, listing_id IS NOT NULL AND scraped_date IS NOT NULL AS has_key,
           try_strptime(regexp_extract(lower(source_file), '(^|/)(\d\d_\d{4})\.csv$', 2), '%m_%Y')::DATE AS file_month,
           count(DISTINCT source_file) OVER (PARTITION BY listing_id, scraped_date) AS files
    FROM listings_raw
)
SELECT source_file, file_month, count(*) AS row_count, count(*) FILTER (scraped_date < file_month) AS late_rows,
       count(*) FILTER (NOT has_key) AS keyless_rows,
       count(*) FILTER (has_key) - count(DISTINCT (listing_id, scraped_date)) FILTER (has_key) AS repeated_rows,
       count(*) FILTER (has_key AND files > 1) AS shared_rows
FROM sightings GROUP BY ALL
