SELECT
    feeds.feed,
    count(stamps.feed) AS row_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM (VALUES ('line_status'), ('line_arrivals'), ('station_disruptions')) AS feeds (feed)
LEFT JOIN ${raw_stamps} AS stamps ON stamps.feed = feeds.feed
GROUP BY ALL
