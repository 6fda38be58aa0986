WITH sent AS (
    SELECT feed, polled_at, unnest(documents) AS document FROM ${parsed_responses}
), fields AS (
    SELECT *, unnest(json_keys(document)) AS field FROM sent
)
SELECT
    feed, field,
    count(*) FILTER (json_type(document, field) <> 'NULL') AS filled_docs,
    count(*) FILTER (json_type(document, field) = 'NULL') AS null_docs,
    (SELECT count(*) FROM sent WHERE sent.feed = fields.feed) - count(*) AS absent_docs,
    min(polled_at) AS first_seen,
    max(polled_at) AS last_seen
FROM fields
GROUP BY feed, field
