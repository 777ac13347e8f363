-- uses: listing_month_latest, area_demographics
WITH windows AS (
    SELECT DISTINCT month_start - INTERVAL 11 MONTH AS first_month, month_start AS last_month FROM listing_month_latest
    WHERE first_month >= (SELECT min(month_start) FROM listing_month_latest)
), hosts AS (
    SELECT last_month, last(listing_neighbourhood ORDER BY month_start) AS area, ifnull(sum(est_revenue), 0) AS earned
    FROM listing_month_latest JOIN windows ON month_start BETWEEN first_month AND last_month
    WHERE host_id IS NOT NULL GROUP BY last_month, host_id HAVING count(DISTINCT listing_id) = 1
)
SELECT last_month, area AS lga_name, 12 * mortgage AS annual_mortgage, count(*) AS total_hosts,
       count(*) FILTER (earned >= 12 * mortgage::DECIMAL(24, 4)) AS hosts_covering,
       100 * hosts_covering / total_hosts AS pct_hosts_covering
FROM hosts JOIN area_demographics USING (area) WHERE mortgage IS NOT NULL GROUP BY last_month, area, mortgage
