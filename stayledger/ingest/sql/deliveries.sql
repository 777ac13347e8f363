-- Every delivery with its header's names, its number of lines, and whether the monthly load takes it.
SELECT *, [lower(trim(trim(name, '"'), ' '))
       FOR name IN regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS names,
       (SELECT count(*) FROM drop_lines l WHERE l.file_id = f.file_id AND regexp_matches(line, '\S')) AS line_count,
       starts_with(path, 'data/listings/') AND regexp_matches(lower(path), '/\d\d_\d{4}\.csv$')
           AND NOT contains(lower(path), '/archive/') AS is_monthly
FROM drop_files f
