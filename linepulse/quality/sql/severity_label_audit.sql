SELECT
    *,
    status_severity > 6 AS counts_as_disrupted,
    readings / sum(readings) OVER same_label AS share_of_label,
    min(status_severity) OVER same_label <= 6 AND max(status_severity) OVER same_label > 6 AS label_conflict
FROM (
    SELECT status_severity, status_description, count(*) AS readings, count(DISTINCT line_id) AS line_count
    FROM ${stg_line_status}
    GROUP BY ALL
)
WINDOW same_label AS (PARTITION BY status_description)
