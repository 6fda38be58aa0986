WITH seen AS (
    SELECT ingested_at::DATE AS seen_on, station_id, if(vehicle_id <> '', [line_id, vehicle_id], NULL) AS vehicle
    FROM ${dated_predictions}
)
SELECT
    service_date,
    count(*) FILTER (seen_on = service_date) AS predictions,
    count(DISTINCT station_id) FILTER (seen_on = service_date) AS stations,
    count(DISTINCT vehicle) FILTER (seen_on = service_date) AS vehicles,
    count(DISTINCT station_id) AS stations_7d,
    count(DISTINCT vehicle) AS vehicles_7d
FROM (SELECT DISTINCT seen_on AS service_date FROM seen)
JOIN seen ON seen_on BETWEEN service_date - 6 AND service_date
GROUP BY ALL
