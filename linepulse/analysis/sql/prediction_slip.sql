WITH estimates AS (
    SELECT line_id, vehicle_id, station_id, destination_id, ingested_at AS predicted_at, min(expected_arrival) AS due
    FROM ${dated_predictions}
    WHERE vehicle_id <> '' AND destination_id <> '' AND expected_arrival IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (due),
    lead(predicted_at) OVER same_call AS revised_at,
    due AS expected_arrival,
    (epoch_us(lead(due) OVER same_call) - epoch_us(due)) / 1e6 AS slip_seconds
FROM estimates
WINDOW same_call AS (PARTITION BY line_id, vehicle_id, station_id, destination_id ORDER BY predicted_at)
QUALIFY revised_at <= predicted_at + INTERVAL 20 MINUTE
