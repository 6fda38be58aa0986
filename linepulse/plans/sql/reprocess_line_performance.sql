WITH corrected AS (
    SELECT DISTINCT * REPLACE (0 AS id) FROM line_status WHERE status_severity BETWEEN 0 AND 20
)
SELECT
    was.line_id, was.line_name, was.ingested_hour,
    was.status_readings AS old_readings,
    coalesce(becomes.status_readings, 0) AS new_readings,
    was.health_score AS old_health_score,
    becomes.health_score AS new_health_score,
    was.service_status AS old_service_status,
    becomes.service_status AS new_service_status
FROM ${mart_line_performance} AS was
LEFT JOIN (WITH line_status AS (FROM corrected) SELECT * FROM ${mart_line_performance}) AS becomes
    ON becomes.line_id = was.line_id
    AND becomes.line_name = was.line_name
    AND becomes.ingested_hour IS NOT DISTINCT FROM was.ingested_hour
WHERE new_readings <> old_readings
