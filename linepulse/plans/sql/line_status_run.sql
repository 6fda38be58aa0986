WITH history AS (
    SELECT * FROM line_status
    UNION ALL BY NAME
    SELECT * FROM ${accepted_status_rows}
    WHERE ingested_at <= (SELECT max(polled_at) FROM status_responses SEMI JOIN ${valid_status_rows} USING (poll_id))
)
SELECT * FROM (WITH line_status AS (FROM history) SELECT * FROM ${mart_line_performance})
