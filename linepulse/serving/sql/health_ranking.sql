SELECT
    line_id, line_name, ingested_hour, health_score, service_status,
    rank() OVER (ORDER BY health_score DESC) AS health_rank
FROM ${mart_line_performance}
