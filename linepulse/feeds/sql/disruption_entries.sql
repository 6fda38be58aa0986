-- Every affected stop of every poll whose responses are usable.
WITH entries AS (
    SELECT *, unnest(list_resize(stops, greatest(len(stops), 1))) AS stop
    FROM (
        SELECT *, json_extract(document, '$.affectedStops[*]') AS stops
        FROM ${documents_of_usable_polls}
        WHERE feed = 'station_disruptions'
    )
), coded AS (
    SELECT
        *,
        CASE
            WHEN len(stops) > 0 THEN if(json_exists(stop, 'atcoCode'), stop ->> 'atcoCode', '')
            ELSE if(json_exists(document, 'stationAtcoCode'), document ->> 'stationAtcoCode', '')
        END AS code,
        if(json_exists(stop, 'commonName'), stop ->> 'commonName', 'Unknown Station') AS sent_name
    FROM entries
)
SELECT
    poll_id,
    code AS station_id,
    coalesce(listed.station_name, sent_name) AS station_name,
    document ->> 'type' AS disruption_type,
    document ->> 'category' AS category,
    document ->> 'description' AS description,
    document ->> 'additionalInfo' AS additional_info,
    polled_at AS ingested_at,
    true AS kept,
    code IS NULL OR coalesce(listed.station_name, sent_name) IS NULL AS faulty
FROM coded
LEFT JOIN station_names AS listed ON listed.station_id = upper(code)
