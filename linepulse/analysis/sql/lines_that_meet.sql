WITH stops AS (SELECT DISTINCT line_id, station_id FROM ${dated_predictions} WHERE line_id <> '' AND station_id <> '')
SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS shared_stations
FROM stops AS a
JOIN stops AS b ON a.station_id = b.station_id AND a.line_id <> b.line_id
GROUP BY ALL
