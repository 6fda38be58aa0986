SELECT
    feed,
    ingested_at::DATE AS ingested_date,
    count(*) AS rows_before,
    count(*) FILTER (expired) AS rows_deleted,
    count(*) FILTER (expired IS NOT TRUE) AS rows_kept,
    min(ingested_at) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, ingested_at < max(ingested_at) OVER () - to_hours(90 * 24) AS expired FROM ${raw_stamps})
GROUP BY ALL
