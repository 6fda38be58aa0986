WITH shares AS (
    SELECT line_id, hour(ingested_at) AS hour_of_day, count(*) AS readings, avg((status_severity > 6)::INTEGER) AS share
    FROM ${dated_readings}
    GROUP BY ALL
), by_line AS (
    SELECT line_id, map(list(hour_of_day), list(share)) AS share_at FROM shares GROUP BY ALL HAVING sum(readings) >= 96
)
SELECT line_id, list_transform(range(24), lambda hour_of_day: coalesce(share_at[hour_of_day], 0)) AS profile
FROM by_line
