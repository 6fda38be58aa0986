WITH instants AS (
    SELECT station_id, disruption_type, ingested_at, count(*) AS notices FROM ${dated_notices} GROUP BY ALL
), marked AS (
    SELECT *, if(lag(ingested_at) OVER timeline >= ingested_at - INTERVAL 35 MINUTE, NULL, ingested_at) AS opened_at
    FROM instants
    WINDOW timeline AS (PARTITION BY station_id, disruption_type ORDER BY ingested_at)
)
SELECT station_id, disruption_type, first_seen, max(ingested_at) AS last_seen, sum(notices)::BIGINT AS notices
FROM (
    SELECT *, max(opened_at) OVER (PARTITION BY station_id, disruption_type ORDER BY ingested_at) AS first_seen
    FROM marked
)
GROUP BY ALL
