SELECT * REPLACE (lower(trim(line_id, ' ')) AS line_id, lower(trim(station_id, ' ')) AS station_id)
FROM line_arrivals
WHERE line_id IS NOT NULL AND station_id IS NOT NULL AND time_to_station > 0 AND ingested_at IS NOT NULL
