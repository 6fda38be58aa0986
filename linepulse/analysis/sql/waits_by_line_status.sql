SELECT
    prediction.line_id,
    CASE
        WHEN state.ingested_at >= prediction.ingested_at - INTERVAL 20 MINUTE
        THEN if(severity > 6, 'disrupted', 'normal')
        ELSE 'unknown'
    END AS line_state,
    count(*) AS predictions,
    avg(time_to_station) AS avg_wait_seconds,
    max(time_to_station) AS max_wait_seconds
FROM ${dated_predictions} AS prediction
ASOF LEFT JOIN ${line_states} AS state
    ON state.line_id = prediction.line_id AND prediction.ingested_at >= state.ingested_at
GROUP BY ALL
