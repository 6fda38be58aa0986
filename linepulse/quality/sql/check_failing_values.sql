-- Exported ids are unique, and bands and grades come from fixed lists, so only these two checks can fail.
SELECT
    'stg_line_status' AS model, 'accepted_values' AS check_name, 'status_severity' AS column_name,
    status_severity::VARCHAR AS bad_value,
    count(*) AS n_records
FROM ${stg_line_status}
WHERE status_severity NOT BETWEEN 0 AND 20
GROUP BY status_severity
UNION ALL
SELECT 'mart_station_reliability', 'unique', 'station_id', station_id, count(*)
FROM ${mart_station_reliability}
GROUP BY station_id
HAVING count(*) > 1
