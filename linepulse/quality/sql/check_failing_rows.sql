WITH nulls AS (
    SELECT 'raw_line_status' AS model, id, ingested_at, unnest([
        if(line_id IS NULL, 'line_id', NULL),
        if(status_severity IS NULL, 'status_severity', NULL),
        if(ingested_at IS NULL, 'ingested_at', NULL)
    ]) AS column_name FROM line_status
    UNION ALL
    SELECT 'raw_line_arrivals', id, ingested_at, unnest([
        if(line_id IS NULL, 'line_id', NULL),
        if(station_id IS NULL, 'station_id', NULL),
        if(time_to_station IS NULL, 'time_to_station', NULL)
    ]) FROM line_arrivals
    UNION ALL
    SELECT 'raw_station_disruptions', id, ingested_at, 'station_id' FROM station_disruptions WHERE station_id IS NULL
)
SELECT model, 'not_null' AS check_name, column_name, id, ingested_at, NULL::INTEGER AS bad_value
FROM nulls
WHERE column_name IS NOT NULL
UNION ALL
SELECT 'stg_line_status', 'assert_status_severity_range', 'status_severity', id, _loaded_at, status_severity
FROM ${stg_line_status}
WHERE status_severity NOT BETWEEN 0 AND 20
