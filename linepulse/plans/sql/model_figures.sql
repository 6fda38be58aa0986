-- Expects the histories stored_readings and stored_notices, and what each line mart covers: hourly and daily.
SELECT 'raw_line_status' AS model, count(*) AS row_count, NULL::BIGINT AS rows_covered, NULL::DOUBLE AS value_total
FROM stored_readings
UNION ALL
SELECT 'raw_station_disruptions', count(*), NULL, NULL FROM stored_notices
UNION ALL
SELECT 'mart_line_performance', count(*), coalesce(sum(status_readings), 0)::BIGINT, coalesce(fsum(health_score), 0)
FROM (WITH line_status AS (FROM hourly) SELECT * FROM ${mart_line_performance})
UNION ALL
SELECT
    'mart_disruption_trends', count(*), coalesce(sum(total_readings), 0)::BIGINT,
    coalesce(fsum(abs(severity_change)), 0)
FROM (WITH line_status AS (FROM daily) SELECT * FROM ${mart_disruption_trends})
UNION ALL
SELECT
    'mart_station_reliability', count(*), coalesce(sum(total_disruptions), 0)::BIGINT,
    coalesce(sum(disruption_rank), 0)::DOUBLE
FROM (WITH station_disruptions AS (FROM stored_notices) SELECT * FROM ${mart_station_reliability})
