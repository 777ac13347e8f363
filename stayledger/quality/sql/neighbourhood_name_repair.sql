-- levenshtein() counts bytes, so every pair is first respelt in an ASCII alphabet of its own characters.
WITH known AS (SELECT DISTINCT lower(trim(suburb_name, ' ')) AS suburb FROM lga_suburb_raw WHERE suburb <> ''),
places AS (
    SELECT place, count(*) AS row_count FROM (SELECT lower(trim(host_neighbourhood, ' ')) AS place FROM listings_raw)
    WHERE place <> '' AND place NOT IN (FROM known) GROUP BY place
), alphabets AS (
    SELECT place, suburb, list_distinct(string_split(place || suburb, '')) AS letters,
           array_to_string(letters, '') AS own,
           array_to_string([chr(i::INT) FOR i IN generate_series(1, len(letters))], '') AS plain
    FROM places JOIN known ON abs(length(place) - length(suburb)) <= 2
), nearest AS (
    SELECT place, suburb, levenshtein(translate(place, own, plain), translate(suburb, own, plain)) AS distance
    FROM alphabets QUALIFY distance <= 2 AND distance = min(distance) OVER (PARTITION BY place)
)
SELECT place AS host_neighbourhood, row_count, min(suburb) AS suburb_name, min(distance)::INT AS edit_distance,
       count(suburb) AS tied_suburbs
FROM places LEFT JOIN nearest USING (place) GROUP BY ALL
