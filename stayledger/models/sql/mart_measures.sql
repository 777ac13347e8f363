-- uses: fact_listings_monthly_scd, dim_host_scd
-- The measures of the area mart (by_area) and of the property mart.
WITH joined AS (
    SELECT f.*, host_is_superhost, has_availability IS TRUE AS active, if(active, price, NULL) AS asked
    FROM fact_listings_monthly_scd f LEFT JOIN dim_host_scd USING (host_sk)
), months AS (
    SELECT grouping(listing_neighbourhood) = 0 AS by_area,
           listing_neighbourhood, property_type, room_type, accommodates, month_start,
           count(*) AS total_listings, count(*) FILTER (active) AS active_listings,
           if(bool_and(active), 100, 0)::DOUBLE AS active_listings_rate,
           min(asked) AS min_price, max(asked) AS max_price, median(asked::DOUBLE) AS median_price,
           avg(asked) AS avg_price,
           count(DISTINCT host_id) AS distinct_hosts,
           count(*) FILTER (host_is_superhost) // nullif(distinct_hosts, 0) AS superhost_rows_per_host,
           if(by_area, superhost_rows_per_host * 100, superhost_rows_per_host // 100)::DOUBLE AS superhost_rate,
           round((avg(review_scores_rating) FILTER (active AND NOT isnan(review_scores_rating)))::DECIMAL(38, 9),
           2)::DOUBLE
               AS avg_review_score,
           if(by_area, sum(stays_in_month) FILTER (active), sum(stays_in_month))::BIGINT AS total_stays,
           round((avg(est_revenue) FILTER (active))::DECIMAL(38, 9), 2)::DOUBLE AS avg_est_revenue_active
    FROM joined
    GROUP BY month_start, GROUPING SETS ((listing_neighbourhood), (property_type, room_type, accommodates))
), growth AS (
    SELECT * EXCLUDE (superhost_rows_per_host),
           active_listings / nullif(lag(active_listings) OVER series, 0) AS of_active,
           (total_listings - active_listings) / nullif(lag(total_listings - active_listings) OVER series, 0)
               AS of_others
    FROM months
    WINDOW series AS (PARTITION BY by_area, listing_neighbourhood, property_type, room_type, accommodates
        ORDER BY month_start)
)
SELECT * EXCLUDE (of_active, of_others),
       round((100 * of_active - 100)::DECIMAL(38, 9), 2)::DOUBLE AS pct_change_active,
       round((100 * of_others - 100)::DECIMAL(38, 9), 2)::DOUBLE AS pct_change_inactive
FROM growth
