SELECT
    line_name,
    sum(round(disruption_rate_pct * 10)::BIGINT) / 10 AS total_disruption_rate,
    avg(avg_severity) AS avg_severity,
    max(peak_severity) AS peak_severity,
    row_number() OVER (ORDER BY total_disruption_rate DESC, line_name) AS chart_position
FROM ${mart_disruption_trends}
GROUP BY line_name
