SELECT
    id,
    lower(trim(line_id, ' ')) AS line_id,
    lower(trim(station_id, ' ')) AS station_id,
    coalesce(station_name, 'Unknown Station') AS station_name,
    coalesce(destination_name, 'Unknown') AS destination_name,
    time_to_station AS time_to_station_seconds,
    ((20 * time_to_station::BIGINT + 60) // 120) / 10 AS time_to_station_minutes,
    expected_arrival,
    ingested_at AS _loaded_at,
    date_trunc('hour', ingested_at) AS ingested_hour
FROM line_arrivals
WHERE line_id IS NOT NULL AND station_id IS NOT NULL AND time_to_station > 0
