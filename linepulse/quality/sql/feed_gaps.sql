SELECT * EXCLUDE (latest), (epoch_us(coalesce(gap_end, latest)) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT
        line_id,
        ingested_at AS gap_start,
        lead(ingested_at) OVER (PARTITION BY line_id ORDER BY ingested_at) AS gap_end,
        max(ingested_at) OVER () AS latest
    FROM ${line_states}
)
WHERE gap_seconds > 1200
