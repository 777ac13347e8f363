WITH texts AS (
    SELECT date_trunc('month', r.scraped_date)::DATE AS month_start, COLUMNS(* EXCLUDE (source_file, loaded_at))::TEXT
    FROM listings_raw r
), cells AS (
    SELECT *, column_name LIKE 'review_scores%' AND value IN ('nan', '-nan') AS is_nan
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
)
SELECT month_start, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (is_nan) AS nan_count, count(DISTINCT value) FILTER (NOT is_nan) AS distinct_count
FROM cells GROUP BY ALL
