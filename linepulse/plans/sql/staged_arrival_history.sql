-- Exported and polled arrivals as staged, with each row's poll and without its id.
WITH history AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER () AS id)
    FROM (
        SELECT * FROM line_arrivals
        UNION ALL BY NAME
        SELECT *, count(DISTINCT line_id) OVER (PARTITION BY poll_id) >= 8 AS poll_valid FROM ${accepted_arrival_rows}
    )
)
SELECT staged.* EXCLUDE (id), poll_id, poll_valid
FROM (WITH line_arrivals AS (FROM history) SELECT * FROM ${stg_line_arrivals}) AS staged
JOIN history USING (id)
