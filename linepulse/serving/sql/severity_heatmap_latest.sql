SELECT line_name, hour(ingested_hour)::INTEGER AS hour_of_day, avg(avg_severity) AS avg_severity
FROM ${latest_line_performance}
WHERE ingested_hour IS NOT NULL
GROUP BY ALL
