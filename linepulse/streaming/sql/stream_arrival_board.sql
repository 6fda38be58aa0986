SELECT
    line_id, station_id,
    id AS prediction_id,
    vehicle_id, platform_name,
    coalesce(destination_name, 'Unknown') AS destination_name,
    time_to_station, expected_arrival, ingested_at
FROM ${dated_predictions}
QUALIFY row_number() OVER (PARTITION BY line_id, station_id ORDER BY ingested_at DESC, time_to_station, id) = 1
