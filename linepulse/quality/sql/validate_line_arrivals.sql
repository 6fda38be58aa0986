WITH runs AS (
    SELECT midnight + to_minutes(unnest(range(5, 1440, 15))) AS as_of
    FROM (SELECT DISTINCT date_trunc('day', ingested_at) AS midnight FROM line_arrivals WHERE ingested_at IS NOT NULL)
)
SELECT
    as_of,
    count(id) AS row_count,
    count(DISTINCT line_id) AS distinct_lines,
    row_count > 0 AS recent_rows_exist,
    count(id) FILTER (time_to_station < 0) = 0 AS no_negative_wait_times,
    distinct_lines >= 8 AS sufficient_line_coverage,
    recent_rows_exist AND no_negative_wait_times AND sufficient_line_coverage AS valid
FROM runs
LEFT JOIN line_arrivals ON ingested_at BETWEEN as_of - INTERVAL 5 MINUTE AND as_of
GROUP BY as_of
