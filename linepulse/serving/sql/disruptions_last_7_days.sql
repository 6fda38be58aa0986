SELECT
    line_id, as_of,
    count(*) AS total_readings,
    count(*) FILTER (status_severity > 6) AS disrupted_readings,
    count(DISTINCT ingested_date) FILTER (status_severity > 6) AS disrupted_days
FROM (SELECT *, max(ingested_date) OVER () AS as_of FROM ${dated_readings})
WHERE as_of - ingested_date <= 6
GROUP BY ALL
