WITH judged AS (
    SELECT
        'line_status' AS feed, id, ingested_at,
        line_id IS NULL OR line_name IS NULL OR status_severity IS NULL AS faulty
    FROM line_status
    UNION ALL
    SELECT
        'line_arrivals', id, ingested_at,
        line_id IS NULL OR station_id IS NULL OR station_name IS NULL OR time_to_station IS NULL
    FROM line_arrivals
    UNION ALL
    SELECT 'station_disruptions', id, ingested_at, station_id IS NULL OR station_name IS NULL FROM station_disruptions
)
SELECT
    feed,
    ingested_at::DATE AS ingested_date,
    count(*) FILTER (NOT faulty) AS rows_loaded,
    count(*) FILTER (faulty) AS rows_set_aside,
    count(DISTINCT ingested_at) FILTER (NOT faulty) AS batches,
    max(id) FILTER (NOT faulty) AS last_id
FROM judged
GROUP BY ALL
