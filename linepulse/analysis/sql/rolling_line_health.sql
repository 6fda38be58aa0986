WITH weeks AS (
    SELECT
        days.line_id, trend_date,
        count(DISTINCT ingested_date) AS days_observed,
        count(*) AS readings,
        count(*) FILTER (status_severity > 6) AS disrupted_readings,
        least(greatest((2001 * count(*) - 100 * sum(status_severity)) // (2 * count(*)), 0), 1000) / 10 AS health_score
    FROM (SELECT DISTINCT line_id, ingested_date AS trend_date FROM ${dated_readings}) AS days
    JOIN ${dated_readings} AS reading
        ON reading.line_id = days.line_id AND ingested_date BETWEEN trend_date - 6 AND trend_date
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY trend_date ORDER BY health_score DESC) AS health_rank FROM weeks
