-- uses: census_records
SELECT upper(trim(lga_name, ' ')) AS area, census_table, entry.key AS field, max(entry.value) AS value
FROM lga_code_raw JOIN (SELECT *, unnest(map_entries(figures)) AS entry FROM census_records) USING (lga_code)
GROUP BY ALL
