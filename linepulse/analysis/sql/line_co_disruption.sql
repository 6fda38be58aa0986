WITH hours AS (SELECT line_id, ingested_hour, max(status_severity) > 6 AS disrupted FROM ${dated_readings} GROUP BY ALL)
SELECT
    line_a, line_b, shared_stations,
    count(b.line_id) AS common_hours,
    count(b.line_id) FILTER (a.disrupted) AS a_hours,
    count(b.line_id) FILTER (b.disrupted) AS b_hours,
    count(b.line_id) FILTER (a.disrupted AND b.disrupted) AS both_hours,
    both_hours * common_hours / nullif(a_hours * b_hours, 0) AS lift
FROM ${lines_that_meet}
LEFT JOIN hours AS a ON a.line_id = line_a
LEFT JOIN hours AS b ON b.line_id = line_b AND b.ingested_hour = a.ingested_hour
WHERE line_a < line_b
GROUP BY line_a, line_b, shared_stations
