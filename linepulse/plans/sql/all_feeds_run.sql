WITH notices AS MATERIALIZED ${accepted_disruption_rows},
stored AS (
    SELECT 'line_status' AS feed, poll_id, count(*) AS stored_rows, bool_and(status_severity BETWEEN 0 AND 20) AS sound
    FROM ${accepted_status_rows}
    GROUP BY poll_id
    UNION ALL
    SELECT 'line_arrivals', poll_id, count(*), count(DISTINCT line_id) >= 8
    FROM ${accepted_arrival_rows}
    GROUP BY poll_id
    UNION ALL
    SELECT 'station_disruptions', poll_id, count(*), true FROM notices GROUP BY poll_id
), polls AS (
    SELECT feed, poll_id, max(polled_at) AS polled_at FROM ${parsed_responses} GROUP BY ALL
), checked AS (
    SELECT feed, poll_id, stored_rows, concat_ws(
        ',',
        if(feed = 'station_disruptions' AND (history_start <= polled_at) IS NOT TRUE, 'ever_loaded', NULL),
        if(feed <> 'station_disruptions' AND stored_rows IS NULL, 'recent_rows_exist', NULL),
        if(feed = 'line_status' AND NOT sound, 'severity_in_range', NULL),
        if(feed = 'line_arrivals' AND sound IS NOT TRUE, 'sufficient_line_coverage', NULL)
    ) AS failed_checks
    FROM (SELECT *, (SELECT min(ingested_at) FROM notices) AS history_start FROM polls)
    JOIN ${accepted_polls} USING (feed, poll_id)
    LEFT JOIN stored USING (feed, poll_id)
)
SELECT
    feed, poll_id, polled_at,
    if(failed_checks IS NULL, 'rejected', if(failed_checks = '', 'valid', 'invalid')) AS outcome,
    coalesce(stored_rows, 0) AS rows_inserted,
    failed_checks
FROM polls
LEFT JOIN checked USING (feed, poll_id)
