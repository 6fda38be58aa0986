SELECT
    id,
    lower(trim(line_id, ' ')) AS line_id,
    array_to_string(
        list_transform(
            regexp_extract_all(line_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
            lambda part: upper(part[1]) || lower(part[2:])
        ),
        ''
    ) AS line_name,
    status_severity,
    coalesce(status_severity_description, 'Unknown') AS status_description,
    coalesce(reason, '') AS disruption_reason,
    coalesce(disruption_category, 'None') AS disruption_category,
    ingested_at AS _loaded_at,
    date_trunc('hour', ingested_at) AS ingested_hour,
    ingested_at::DATE AS ingested_date
FROM line_status
WHERE line_id IS NOT NULL AND status_severity IS NOT NULL
