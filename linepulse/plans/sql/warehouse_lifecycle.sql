WITH old_readings AS MATERIALIZED ${status_before_last_date},
old_notices AS MATERIALIZED (WITH line_status AS (FROM station_disruptions) SELECT * FROM ${status_before_last_date}),
repaired AS MATERIALIZED (
    SELECT * REPLACE (
        coalesce(
            (SELECT min(station_name) FROM station_names WHERE lower(station_id) = lower(notice.station_id)),
            station_name
        ) AS station_name
    )
    FROM station_disruptions AS notice
), loaded AS MATERIALIZED (
    SELECT * FROM line_status
    UNION ALL BY NAME
    SELECT * EXCLUDE (poll_id) FROM ${accepted_status_rows}
), admitted AS MATERIALIZED (
    SELECT * FROM loaded
    WHERE id IS NOT NULL
        OR ingested_at <= (SELECT max(polled_at) FROM status_responses SEMI JOIN ${valid_status_rows} USING (poll_id))
), retention AS MATERIALIZED (
    SELECT max(ingested_at) - INTERVAL 90 DAYS AS cutoff
    FROM (SELECT ingested_at FROM loaded UNION ALL SELECT ingested_at FROM repaired)
)
SELECT 'build' AS stage, * FROM (
    WITH stored_readings AS (FROM old_readings), stored_notices AS (FROM old_notices),
        hourly AS (FROM old_readings), daily AS (FROM old_readings)
    SELECT * FROM ${model_figures}
)
UNION ALL
SELECT 'merge', * FROM (
    WITH stored_readings AS (FROM line_status), stored_notices AS (FROM station_disruptions),
        hourly AS (FROM stored_readings), daily AS (FROM stored_readings)
    SELECT * FROM ${model_figures}
)
UNION ALL
SELECT 'repair', * FROM (
    WITH stored_readings AS (FROM line_status), stored_notices AS (FROM repaired), daily AS (FROM stored_readings)
    SELECT * FROM ${corrected_model_figures}
)
UNION ALL
SELECT 'run', * FROM (
    WITH stored_readings AS (FROM loaded), stored_notices AS (FROM repaired), daily AS (FROM admitted)
    SELECT * FROM ${corrected_model_figures}
)
UNION ALL
SELECT 'retention', * FROM (
    WITH stored_readings AS (FROM loaded WHERE (ingested_at < (FROM retention)) IS NOT TRUE),
        stored_notices AS (FROM repaired WHERE (ingested_at < (FROM retention)) IS NOT TRUE),
        daily AS (FROM stored_readings)
    SELECT * FROM ${corrected_model_figures}
)
