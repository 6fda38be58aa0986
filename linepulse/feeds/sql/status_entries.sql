-- Every status of every poll whose responses are usable; a line without statuses leaves a row that is not kept.
WITH entries AS (
    SELECT *, unnest(list_resize(statuses, greatest(len(statuses), 1))) AS status
    FROM (
        SELECT *, json_extract(document, '$.lineStatuses[*]') AS statuses
        FROM ${documents_of_usable_polls}
        WHERE feed = 'line_status'
    )
)
SELECT
    poll_id,
    if(json_exists(document, 'id'), document ->> 'id', '') AS line_id,
    if(json_exists(document, 'name'), document ->> 'name', '') AS line_name,
    CASE
        WHEN NOT json_exists(status, 'statusSeverity') THEN 0
        WHEN json_type(status, 'statusSeverity') LIKE '%BIGINT' THEN TRY_CAST(status ->> 'statusSeverity' AS INTEGER)
    END AS status_severity,
    status ->> 'statusSeverityDescription' AS status_severity_description,
    status ->> 'reason' AS reason,
    status ->> '$.disruption.category' AS disruption_category,
    status ->> '$.disruption.description' AS disruption_description,
    polled_at AS ingested_at,
    len(statuses) > 0 AS kept,
    json_type(document, 'lineStatuses') IS NOT DISTINCT FROM 'NULL'
        OR (kept AND (line_id IS NULL OR line_name IS NULL OR status_severity IS NULL)) AS faulty
FROM entries
