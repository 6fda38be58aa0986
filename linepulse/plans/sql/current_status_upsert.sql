SELECT
    line_id,
    id AS reading_id,
    status_severity, status_description, disruption_reason, ingested_at,
    min(ingested_at) OVER (PARTITION BY line_id) AS first_seen
FROM ${dated_readings}
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC, status_severity DESC, id) = 1
