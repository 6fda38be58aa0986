SELECT
    line_id,
    isodow(ingested_at AT TIME ZONE 'Europe/London')::INTEGER AS local_weekday,
    hour(ingested_at AT TIME ZONE 'Europe/London')::INTEGER AS local_hour,
    count(*) AS readings,
    count(*) FILTER (status_severity > 6) AS disrupted_readings,
    avg(status_severity) AS avg_severity
FROM ${dated_readings}
GROUP BY ALL
