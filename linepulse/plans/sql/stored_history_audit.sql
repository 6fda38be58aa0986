WITH loaded AS (
    SELECT * FROM line_status
    UNION ALL BY NAME
    SELECT * FROM ${accepted_status_rows}
)
SELECT
    lookup_id, was.line_id, was.asked_at,
    was.status_at AS old_status_at, was.entries AS old_entries, was.status_severity AS old_severity,
    becomes.status_at AS new_status_at, becomes.entries AS new_entries, becomes.status_severity AS new_severity,
    old_severity IS DISTINCT FROM new_severity AS revised
FROM ${status_as_of} AS was
JOIN (WITH line_status AS (FROM loaded) SELECT * FROM ${status_as_of}) AS becomes USING (lookup_id)
