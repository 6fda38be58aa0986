SELECT
    line_id,
    ingested_at::DATE AS service_date,
    count(*) AS predictions,
    count(*) FILTER (affected) AS affected_predictions,
    count(DISTINCT station_id) FILTER (affected) AS affected_stations
FROM (
    SELECT *, station_id <> '' AND EXISTS (
        FROM ${dated_notices} AS notice
        WHERE notice.station_id = prediction.station_id
            AND epoch_us(prediction.ingested_at) - epoch_us(notice.ingested_at) BETWEEN 0 AND 35 * 60e6
    ) AS affected
    FROM ${dated_predictions} AS prediction
)
GROUP BY ALL
