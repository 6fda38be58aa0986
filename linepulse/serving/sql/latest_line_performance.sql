SELECT line_id, line_name, avg_severity, max_severity, health_score, service_status, disruption_rate_pct, ingested_hour
FROM ${mart_line_performance}
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_hour DESC NULLS LAST, line_name DESC) = 1
