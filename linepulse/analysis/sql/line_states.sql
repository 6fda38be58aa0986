SELECT line_id, ingested_at, max(status_severity) AS severity FROM ${dated_readings} GROUP BY ALL
