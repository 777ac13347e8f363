-- uses: listing_month_latest
WITH listings AS (SELECT listing_id, min(month_start) AS cohort_month FROM listing_month_latest GROUP BY ALL),
chances AS (
    SELECT *, unnest(generate_series(cohort_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM listings, (SELECT max(month_start) AS last_month FROM listing_month_latest)
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, count(*) AS cohort_listings,
       count(scraped_date) AS listed, count(*) FILTER (has_availability) AS active,
       listed / cohort_listings AS listed_share, active / cohort_listings AS active_share
FROM chances LEFT JOIN listing_month_latest USING (listing_id, month_start) GROUP BY cohort_month, months_since
