-- uses: listing_month_latest
SELECT listing_id, month_start, listing_neighbourhood, room_type, price,
       low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile, if(price < low, 'low', 'high') AS side
FROM (
    SELECT *, (quantile_cont(price::DOUBLE, 0.25) OVER market)::DECIMAL(24, 4) AS low,
           (quantile_cont(price::DOUBLE, 0.75) OVER market)::DECIMAL(24, 4) AS high
    FROM listing_month_latest WHERE has_availability
    WINDOW market AS (PARTITION BY listing_neighbourhood, room_type, month_start)
)
WHERE price NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
