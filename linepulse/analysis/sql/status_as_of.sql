WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY line_id, ingested_at) AS entries
    FROM ${dated_readings}
    QUALIFY row_number() OVER (PARTITION BY line_id, ingested_at ORDER BY status_severity DESC, id) = 1
)
SELECT
    lookup_id, asked.line_id, asked_at,
    ingested_at AS status_at,
    coalesce(entries, 0) AS entries,
    status_severity, status_description, disruption_reason
FROM (SELECT * REPLACE (lower(trim(line_id, ' ')) AS line_id) FROM status_lookups) AS asked
ASOF LEFT JOIN answers ON answers.line_id = asked.line_id AND asked_at >= ingested_at
