-- uses: multi_listing_hosts
SELECT nullif(count(*) FILTER (n_lgas = 1), 0) AS superhosts_single_lga,
       nullif(count(*) FILTER (n_lgas <> 1), 0) AS superhosts_multiple_lga
FROM multi_listing_hosts
