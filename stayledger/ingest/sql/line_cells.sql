-- uses: split_lines
-- Every listing column of every acceptable line: as written, and as the text of its value, null if it has none.
WITH kinds AS (
    SELECT column_name, column_type AS kind FROM (DESCRIBE SELECT * EXCLUDE (source_file, loaded_at) FROM listings_raw)
    UNION ALL SELECT 'neighbourhood_cleansed', 'VARCHAR'
), written AS (
    SELECT line_id, file_id, column_name, kind, fields[list_position(names, column_name)] AS raw_value,
           trim(raw_value, ' ') AS bare
    FROM split_lines, kinds WHERE shape IS NULL OR shape = 'too_few_fields'
)
SELECT *, CASE
    WHEN kind = 'VARCHAR' THEN if(raw_value IN (
        '', 'NaT', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
        '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', 'NULL', 'null', 'None'), NULL, raw_value)
    WHEN kind = 'BOOLEAN' THEN if(lower(bare) IN ('t', 'f', 'true', 'false'), bare, NULL)
    WHEN kind = 'DATE' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_cast(bare AS DATE)::TEXT
    WHEN kind = 'DATE' THEN if(regexp_full_match(bare, '\d\d?/\d\d?/\d{4}'), try_strptime(bare, '%d/%m/%Y')::DATE::TEXT,
    NULL)
    WHEN NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)') THEN NULL
    WHEN kind = 'DOUBLE' THEN bare
    WHEN kind = 'DECIMAL(18,2)' THEN try_cast(bare AS DECIMAL(18, 2))::TEXT
    WHEN NOT regexp_full_match(bare, '[+-]?\d+(\.0+)?') THEN NULL
    WHEN kind = 'INTEGER' THEN try_cast(bare AS INTEGER)::TEXT
    ELSE try_cast(bare AS BIGINT)::TEXT
END AS value
FROM written
