WITH judged AS (
    SELECT 'line_status' AS feed, ingested_at, line_id IS NULL AS null_key, status_severity IS NULL AS bad_value
    FROM line_status
    UNION ALL
    SELECT 'line_arrivals', ingested_at, line_id IS NULL OR station_id IS NULL, coalesce(time_to_station, 0) <= 0
    FROM line_arrivals
    UNION ALL
    SELECT 'station_disruptions', ingested_at, station_id IS NULL, false FROM station_disruptions
)
SELECT
    feed,
    ingested_at::DATE AS ingested_date,
    count(*) AS raw_rows,
    count(*) FILTER (null_key) AS dropped_null_key,
    count(*) FILTER (bad_value AND NOT null_key) AS dropped_value,
    raw_rows - dropped_null_key - dropped_value AS staged_rows,
    if(feed = 'line_arrivals', NULL, staged_rows) AS mart_rows_covered
FROM judged
GROUP BY feed, ingested_date
