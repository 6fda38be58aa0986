WITH vehicles AS (
    SELECT line_id, station_id, platform_name, ingested_at, vehicle_id, min(time_to_station) AS due_in
    FROM ${dated_predictions}
    WHERE vehicle_id <> '' AND platform_name <> ''
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(due_in) OVER board - due_in AS headway
    FROM vehicles
    WINDOW board AS (PARTITION BY line_id, station_id, platform_name, ingested_at ORDER BY due_in)
)
SELECT
    line_id, station_id, platform_name,
    count(*) AS headways,
    avg(headway) AS avg_headway_seconds,
    max(headway) AS max_headway_seconds,
    count(*) FILTER (headway < 60) AS bunched
FROM gaps
WHERE headway IS NOT NULL
GROUP BY ALL
