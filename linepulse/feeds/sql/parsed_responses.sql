WITH landed AS (
    SELECT DISTINCT 'line_status' AS feed, * FROM status_responses
    UNION ALL SELECT DISTINCT 'line_arrivals', * FROM arrival_responses
    UNION ALL SELECT DISTINCT 'station_disruptions', * FROM disruption_responses
), listed AS (
    SELECT
        *,
        TRY_CAST(body AS JSON) AS parsed,
        CASE json_type(parsed) WHEN 'OBJECT' THEN [parsed] WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') END AS items
    FROM landed
)
SELECT
    feed, response_id, poll_id, polled_at,
    CASE
        WHEN feed = 'station_disruptions' AND http_status = 404 THEN 'not_found'
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items) THEN 'ok'
        ELSE 'malformed'
    END AS outcome,
    CASE outcome WHEN 'ok' THEN items WHEN 'not_found' THEN [] END AS documents
FROM listed
