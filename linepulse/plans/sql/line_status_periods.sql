WITH starts AS (
    SELECT *, row_number() OVER timeline AS place, count(*) OVER (PARTITION BY line_id) AS states
    FROM ${line_states}
    WINDOW timeline AS (PARTITION BY line_id ORDER BY ingested_at)
    QUALIFY severity IS DISTINCT FROM lag(severity) OVER timeline
)
SELECT
    line_id,
    ingested_at AS valid_from,
    lead(ingested_at) OVER timeline AS valid_to,
    severity AS status_severity,
    coalesce(lead(place) OVER timeline, states + 1) - place AS polls,
    valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY line_id ORDER BY ingested_at)
