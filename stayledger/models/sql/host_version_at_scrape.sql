WITH days AS (SELECT DISTINCT host_id, scraped_date FROM listings_raw WHERE scraped_date IS NOT NULL),
chosen AS (
    SELECT DISTINCT ON (host_id, scraped_date) host_id, scraped_date, valid_from, host_is_superhost,
           CASE WHEN valid_from > scraped_date THEN 3 WHEN valid_to <= scraped_date THEN 2 ELSE 1 END AS tier
    FROM days JOIN host_history USING (host_id) WHERE valid_from IS NOT NULL
    ORDER BY tier, abs(scraped_date - valid_from), host_is_superhost DESC
)
SELECT listing_id, scraped_date, host_id, ifnull(['in_force', 'latest_prior', 'earliest'][tier], 'none') AS match_kind,
       valid_from, chosen.host_is_superhost
FROM listings_raw LEFT JOIN chosen USING (host_id, scraped_date)
