-- Every wait of each line and hour of day, and of each line, in ascending order.
SELECT line_id, hour_of_day, list(time_to_station ORDER BY time_to_station) AS waits
FROM (SELECT *, hour(ingested_at) AS hour_of_day FROM ${dated_predictions})
GROUP BY line_id, ROLLUP (hour_of_day)
