WITH disrupted AS (
    SELECT line_id, time_bucket(INTERVAL 15 MINUTE, ingested_at) AS slot_start, max(status_severity) AS peak_severity
    FROM ${dated_readings}
    WHERE status_severity > 6
    GROUP BY ALL
), waits AS (
    SELECT line_id, time_bucket(INTERVAL 15 MINUTE, ingested_at) AS slot_start, time_to_station
    FROM ${dated_predictions}
)
SELECT disrupted.*, count(time_to_station) AS predictions, avg(time_to_station) AS avg_wait_seconds
FROM disrupted
LEFT JOIN waits USING (line_id, slot_start)
GROUP BY ALL
