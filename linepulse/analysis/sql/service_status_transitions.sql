WITH bands AS (
    SELECT
        line_id, ingested_hour,
        (2001 * count(*) - 100 * sum(status_severity)) // (2 * count(*)) AS tenths,
        if(tenths >= 800, 'Good',
            if(tenths >= 500, 'Minor Issues', if(tenths >= 200, 'Severe Disruption', 'Suspended'))) AS band
    FROM ${dated_readings}
    GROUP BY line_id, ingested_hour
), moves AS (
    SELECT earlier.line_id, earlier.band AS from_status, later.band AS to_status, count(*) AS transitions
    FROM bands AS earlier
    JOIN bands AS later
        ON later.line_id = earlier.line_id AND later.ingested_hour = earlier.ingested_hour + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY line_id, from_status) AS share FROM moves
