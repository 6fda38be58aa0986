WITH faults AS (
    SELECT feed, poll_id, outcome AS fault FROM ${parsed_responses} WHERE documents IS NULL
    UNION ALL
    SELECT 'line_status', poll_id, CASE
        WHEN NOT kept THEN 'null_status_list'
        WHEN line_id IS NULL THEN 'null_line_id'
        WHEN line_name IS NULL THEN 'null_line_name'
        ELSE 'null_status_severity'
    END FROM ${status_entries} WHERE faulty
    UNION ALL
    SELECT 'line_arrivals', poll_id, CASE
        WHEN line_id IS NULL THEN 'null_line_id'
        WHEN station_id IS NULL THEN 'null_station_id'
        WHEN station_name IS NULL THEN 'null_station_name'
        ELSE 'null_time_to_station'
    END FROM ${arrival_entries} WHERE faulty
    UNION ALL
    SELECT 'station_disruptions', poll_id, if(station_id IS NULL, 'null_station_id', 'null_station_name')
    FROM ${disruption_entries} WHERE faulty
)
SELECT *
FROM (SELECT feed, poll_id, max(polled_at) AS polled_at FROM ${parsed_responses} GROUP BY ALL)
JOIN (SELECT feed, poll_id, min(fault) AS rejected_for FROM faults GROUP BY ALL) USING (feed, poll_id)
