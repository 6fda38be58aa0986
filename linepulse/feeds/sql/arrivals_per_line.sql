WITH entries AS MATERIALIZED ${arrival_entries},
polls AS (
    SELECT poll_id, count(*) FILTER (kept) AS poll_rows, count(*) FILTER (NOT kept) AS poll_filtered
    FROM (SELECT poll_id FROM ${accepted_polls} WHERE feed = 'line_arrivals')
    LEFT JOIN entries USING (poll_id)
    GROUP BY ALL
)
SELECT poll_id, line_id, count(line_id) AS line_rows, poll_rows, poll_filtered
FROM polls
LEFT JOIN (SELECT * FROM entries WHERE kept) USING (poll_id)
GROUP BY ALL
