WITH declared AS (
    SELECT model, check_name, unnest(column_names) AS column_name
    FROM (VALUES
        ('raw_line_status', 'unique', ['id']),
        ('raw_line_status', 'not_null', ['id', 'line_id', 'status_severity', 'ingested_at']),
        ('raw_line_arrivals', 'unique', ['id']),
        ('raw_line_arrivals', 'not_null', ['id', 'line_id', 'station_id', 'time_to_station']),
        ('raw_station_disruptions', 'unique', ['id']),
        ('raw_station_disruptions', 'not_null', ['id', 'station_id']),
        ('stg_line_status', 'unique', ['id']),
        ('stg_line_status', 'not_null', ['id', 'line_id', 'status_severity']),
        ('stg_line_status', 'accepted_values', ['status_severity']),
        ('stg_line_status', 'assert_status_severity_range', ['status_severity']),
        ('stg_line_arrivals', 'unique', ['id']),
        ('stg_line_arrivals', 'not_null', ['id', 'time_to_station_seconds']),
        ('stg_line_arrivals', 'assert_positive_wait_times', ['time_to_station_seconds']),
        ('stg_station_disruptions', 'unique', ['id']),
        ('stg_station_disruptions', 'not_null', ['id', 'station_id']),
        ('mart_line_performance', 'not_null', ['line_id', 'health_score']),
        ('mart_line_performance', 'accepted_values', ['service_status']),
        ('mart_station_reliability', 'unique', ['station_id']),
        ('mart_station_reliability', 'not_null', ['station_id']),
        ('mart_station_reliability', 'accepted_values', ['reliability_grade']),
        ('mart_disruption_trends', 'not_null', ['trend_date', 'line_id'])
    ) AS checks (model, check_name, column_names)
), offences AS (
    SELECT model, check_name, column_name FROM ${check_failing_rows}
    UNION ALL SELECT model, check_name, column_name FROM ${check_failing_values}
    UNION ALL SELECT 'mart_disruption_trends', 'not_null', 'trend_date'
    FROM ${mart_disruption_trends} WHERE trend_date IS NULL
)
SELECT model, check_name, column_name, count(offences.model) AS failures, count(offences.model) = 0 AS passed
FROM declared
LEFT JOIN offences USING (model, check_name, column_name)
GROUP BY ALL
