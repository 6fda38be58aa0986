SELECT
    line_id, week_start, category,
    count(*) AS disrupted_readings,
    count(DISTINCT line_id) AS lines_affected,
    count(DISTINCT (line_id, ingested_hour)) AS disrupted_line_hours,
    avg(status_severity) AS avg_severity
FROM (
    SELECT *, date_trunc('week', ingested_date)::DATE AS week_start, disruption_category AS category
    FROM ${dated_readings}
    WHERE status_severity > 6
)
GROUP BY CUBE (line_id, week_start, category)
HAVING count(*) > 0
