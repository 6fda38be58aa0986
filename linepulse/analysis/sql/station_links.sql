WITH calls AS (
    SELECT line_id, vehicle_id, ingested_at, station_id, min(time_to_station) AS due_in
    FROM ${dated_predictions}
    WHERE line_id <> '' AND station_id <> '' AND vehicle_id <> '' AND time_to_station <= 3600
    GROUP BY ALL
), steps AS (
    SELECT *, lead(station_id) OVER run AS to_station, lead(due_in) OVER run - due_in AS run_seconds
    FROM calls
    WINDOW run AS (PARTITION BY line_id, vehicle_id, ingested_at ORDER BY due_in, station_id)
)
SELECT line_id, station_id AS from_station, to_station, count(*) AS observations, avg(run_seconds) AS avg_run_seconds
FROM steps
WHERE to_station IS NOT NULL
GROUP BY line_id, station_id, to_station
QUALIFY 10 * observations >= sum(observations) OVER (PARTITION BY line_id, station_id)
