WITH verdicts AS (
    SELECT
        ingested_date,
        count(*) AS readings,
        count(*) FILTER (status_severity NOT BETWEEN 0 AND 20 OR _loaded_at IS NULL) AS failing_rows,
        failing_rows = 0 AS published
    FROM ${stg_line_status}
    GROUP BY ingested_date
)
SELECT verdicts.*, count(line_id) AS mart_rows, min(health_score) AS min_health_score
FROM verdicts
LEFT JOIN ${mart_line_performance} AS mart ON mart.ingested_date = if(published, verdicts.ingested_date, NULL)
GROUP BY ALL
