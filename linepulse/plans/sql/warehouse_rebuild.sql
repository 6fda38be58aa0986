WITH models (model, layer, row_count) AS (
    SELECT 'raw_line_status', 'raw', count(*) FROM line_status
    UNION ALL SELECT 'raw_line_arrivals', 'raw', count(*) FROM line_arrivals
    UNION ALL SELECT 'raw_station_disruptions', 'raw', count(*) FROM station_disruptions
    UNION ALL SELECT 'stg_line_status', 'staging', count(*) FROM ${stg_line_status}
    UNION ALL SELECT 'stg_line_arrivals', 'staging', count(*) FROM ${stg_line_arrivals}
    UNION ALL SELECT 'stg_station_disruptions', 'staging', count(*) FROM ${stg_station_disruptions}
    UNION ALL SELECT 'mart_line_performance', 'marts', count(*) FROM ${mart_line_performance}
    UNION ALL SELECT 'mart_station_reliability', 'marts', count(*) FROM ${mart_station_reliability}
    UNION ALL SELECT 'mart_disruption_trends', 'marts', count(*) FROM ${mart_disruption_trends}
)
SELECT model, layer, row_count, count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
FROM models
JOIN ${declared_checks_report} USING (model)
GROUP BY ALL
