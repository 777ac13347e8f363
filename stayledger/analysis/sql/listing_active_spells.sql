-- uses: listing_month_latest
WITH active AS (FROM listing_month_latest WHERE has_availability),
starts AS (
    SELECT listing_id, month_start AS first_month FROM active a
    WHERE NOT EXISTS (FROM active b WHERE b.listing_id = a.listing_id
        AND b.month_start = a.month_start - INTERVAL 1 MONTH)
), spells AS (
    SELECT active.listing_id, first_month, max(month_start) AS last_month, count(*)::INT AS months,
           sum(stays_in_month)::BIGINT AS total_stays, ifnull(sum(est_revenue), 0)::DOUBLE AS total_revenue
    FROM active ASOF JOIN starts ON starts.listing_id = active.listing_id AND month_start >= first_month GROUP BY ALL
)
SELECT spells.*, CASE WHEN last_month = (SELECT max(month_start) FROM listing_month_latest) THEN 'open'
                      WHEN later.listing_id IS NOT NULL THEN 'inactive' ELSE 'absent' END AS end_reason
FROM spells LEFT JOIN listing_month_latest later
    ON later.listing_id = spells.listing_id AND later.month_start = last_month + INTERVAL 1 MONTH
