-- The states of one episode are those that share the next normal state.
SELECT
    line_id,
    min(ingested_at) AS started_at,
    max(ingested_at) AS last_seen_at,
    recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds,
    count(*) AS polls,
    max(severity) AS peak_severity
FROM (
    SELECT
        *,
        min(ingested_at) FILTER (severity <= 6) OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS recovered_at
    FROM ${line_states}
)
WHERE severity > 6
GROUP BY line_id, recovered_at
