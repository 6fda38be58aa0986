SELECT id, nullif(nullif(lower(disruption_category), ''), 'none') AS actual_category
FROM line_status
WHERE reason <> '' AND (
    actual_category IS NULL
    OR ingested_at IS NULL
    OR ingested_at::DATE > (SELECT max(ingested_at)::DATE - 3 FROM line_status)
)
