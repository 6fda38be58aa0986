WITH runs AS (
    SELECT midnight + to_minutes(unnest(range(5, 1440, 15))) AS as_of
    FROM (SELECT DISTINCT date_trunc('day', ingested_at) AS midnight FROM line_status WHERE ingested_at IS NOT NULL)
)
SELECT
    as_of,
    count(id) AS row_count,
    row_count > 0 AS recent_rows_exist,
    count(line_id) = row_count AS no_null_line_ids,
    count(id) FILTER (status_severity NOT BETWEEN 0 AND 20) = 0 AS severity_in_range,
    recent_rows_exist AND no_null_line_ids AND severity_in_range AS valid
FROM runs
LEFT JOIN line_status ON ingested_at BETWEEN as_of - INTERVAL 5 MINUTE AND as_of
GROUP BY as_of
