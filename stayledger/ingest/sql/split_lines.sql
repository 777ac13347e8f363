-- uses: deliveries
SELECT line_id, file_id, names,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
       CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*)?,)*"([^"]|"")*') THEN 'unclosed_quote'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN len(fields) < len(names) THEN 'too_few_fields' END AS shape
FROM drop_lines JOIN deliveries USING (file_id) WHERE regexp_matches(line, '\S')
