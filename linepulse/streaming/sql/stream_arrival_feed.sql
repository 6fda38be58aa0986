SELECT
    poll_id,
    max(ingested_at) AS polled_at,
    count(*) AS row_count,
    count(*) FILTER (time_to_station > 0) AS staged_rows,
    count(*) FILTER (expected_arrival IS NULL) AS untimed_rows,
    count(DISTINCT line_id) AS distinct_lines,
    distinct_lines >= 8 AS valid
FROM ${accepted_arrival_rows}
GROUP BY poll_id
