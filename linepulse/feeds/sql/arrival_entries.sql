-- Every prediction of every poll whose responses are usable.
SELECT
    poll_id,
    document ->> 'vehicleId' AS vehicle_id,
    if(json_exists(document, 'lineId'), document ->> 'lineId', '') AS line_id,
    document ->> 'lineName' AS line_name,
    if(json_exists(document, 'naptanId'), document ->> 'naptanId', '') AS station_id,
    if(json_exists(document, 'stationName'), document ->> 'stationName', '') AS station_name,
    document ->> 'platformName' AS platform_name,
    document ->> 'destinationNaptanId' AS destination_id,
    document ->> 'destinationName' AS destination_name,
    CASE
        WHEN NOT json_exists(document, 'timeToStation') THEN -1
        WHEN json_type(document, 'timeToStation') LIKE '%BIGINT' THEN TRY_CAST(document ->> 'timeToStation' AS INTEGER)
    END AS time_to_station,
    TRY_CAST(regexp_extract(document ->> 'expectedArrival', '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AS expected_arrival,
    polled_at AS ingested_at,
    (time_to_station < 0) IS NOT TRUE AS kept,
    kept AND (line_id IS NULL OR station_id IS NULL OR station_name IS NULL OR time_to_station IS NULL) AS faulty
FROM ${documents_of_usable_polls}
WHERE feed = 'line_arrivals'
