-- Rounding is done on whole numbers, because a floating-point half can tip the wrong way.
WITH line_hours AS (
    SELECT
        line_id, line_name, ingested_hour, ingested_date,
        list(status_severity) AS severities,
        list(disruption_category) AS categories
    FROM ${stg_line_status}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (severities, categories),
    list_sum(severities) / len(severities) AS avg_severity,
    list_max(severities) AS max_severity,
    list_min(severities) AS min_severity,
    len(severities) AS status_readings,
    len(list_filter(severities, lambda severity: severity > 6)) AS disrupted_readings,
    list_unique(categories)::BIGINT AS disruption_types,
    least(greatest((2001 * status_readings - 100 * list_sum(severities)) // (2 * status_readings), 0), 1000) / 10
        AS health_score,
    ((2000 * disrupted_readings + status_readings) // (2 * status_readings)) / 10 AS disruption_rate_pct,
    CASE
        WHEN health_score >= 80 THEN 'Good'
        WHEN health_score >= 50 THEN 'Minor Issues'
        WHEN health_score >= 20 THEN 'Severe Disruption'
        ELSE 'Suspended'
    END AS service_status
FROM line_hours
