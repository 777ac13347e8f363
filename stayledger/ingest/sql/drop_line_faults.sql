-- uses: line_cells
SELECT line_id, file_id, shape AS fault, NULL::TEXT AS column_name, NULL::TEXT AS raw_value
FROM split_lines WHERE shape IS NOT NULL
UNION ALL
SELECT line_id, file_id, 'bad_value', column_name, raw_value
FROM line_cells WHERE kind <> 'VARCHAR' AND value IS NULL AND bare NOT IN ('', 'NaN', 'NaT')
