WITH spans AS (
    SELECT
        *,
        least(lead(ingested_at) OVER (PARTITION BY line_id ORDER BY ingested_at), ingested_at + INTERVAL 15 MINUTE)
            AS ends_at,
        date_trunc('day', ingested_at) + INTERVAL 1 DAY AS midnight
    FROM ${line_states}
), parts AS (
    SELECT line_id, severity, ingested_at, epoch_us(least(ends_at, midnight)) - epoch_us(ingested_at) AS micros
    FROM spans
    UNION ALL
    SELECT line_id, severity, midnight, epoch_us(ends_at) - epoch_us(midnight) FROM spans WHERE ends_at > midnight
)
SELECT
    line_id,
    ingested_at::DATE AS service_date,
    sum(micros) / 1e6 AS observed_seconds,
    sum(if(severity > 6, micros, 0)) / 1e6 AS disrupted_seconds,
    100 * sum(if(severity > 6, 0, micros)) / sum(micros) AS availability_pct
FROM parts
GROUP BY ALL
