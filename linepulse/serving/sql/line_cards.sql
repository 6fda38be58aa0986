SELECT
    line_id, line_name,
    round_even(health_score, 0)::INTEGER AS score,
    service_status, disruption_rate_pct,
    row_number() OVER (ORDER BY line_name, line_id) AS card_position
FROM ${latest_line_performance}
