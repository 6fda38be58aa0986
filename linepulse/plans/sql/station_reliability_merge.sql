WITH last_date AS (
    SELECT id FROM station_disruptions QUALIFY ingested_at::DATE = (max(ingested_at) OVER ())::DATE
), old_rows AS (
    SELECT * FROM station_disruptions WHERE id < ALL (FROM last_date)
)
SELECT
    merged.*,
    if(was.station_id IS NULL, 'inserted', if(was IS DISTINCT FROM merged, 'updated', 'unchanged')) AS change_type
FROM ${mart_station_reliability} AS merged
LEFT JOIN (WITH station_disruptions AS (FROM old_rows) SELECT * FROM ${mart_station_reliability}) AS was
    ON was.station_id = merged.station_id AND was.station_name = merged.station_name
