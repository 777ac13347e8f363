-- Every census record, with its bare code and a map of its numeric fields.
WITH records AS (
    SELECT census_table, ltrim(lga_code, 'LGA') AS lga_code, try_cast(payload AS JSON) AS body
    FROM (SELECT 'g01' AS census_table, * FROM census_g01_raw UNION ALL SELECT 'g02', * FROM census_g02_raw)
)
SELECT census_table, lga_code,
       map_from_entries([entry FOR entry IN [{key: name, value: try_cast(body ->> name AS DOUBLE)}
           FOR name IN json_keys(body)]
                         IF isfinite(entry.value)]) AS figures
FROM records
