SELECT feed, date_trunc('hour', ingested_at) AS hour, count(*) AS row_count, max(ingested_at) AS last_ingested_at
FROM ${raw_stamps}
WHERE ingested_at IS NOT NULL
GROUP BY ALL
