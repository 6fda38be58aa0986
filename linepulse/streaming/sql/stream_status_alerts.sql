SELECT
    line_id,
    ingested_at AS changed_at,
    if(severity > 6, 'disrupted', 'recovered') AS alert,
    severity AS status_severity,
    lag(severity) OVER (PARTITION BY line_id ORDER BY ingested_at) AS previous_severity
FROM ${line_states}
QUALIFY (severity > 6) <> coalesce(previous_severity > 6, false)
