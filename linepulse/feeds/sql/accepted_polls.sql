WITH faulty_polls AS (
    SELECT 'line_status' AS feed, poll_id FROM ${status_entries} WHERE faulty
    UNION SELECT 'line_arrivals', poll_id FROM ${arrival_entries} WHERE faulty
    UNION SELECT 'station_disruptions', poll_id FROM ${disruption_entries} WHERE faulty
)
SELECT feed, poll_id FROM ${read_feed_responses} WHERE poll_documents IS NOT NULL
EXCEPT SELECT * FROM faulty_polls
