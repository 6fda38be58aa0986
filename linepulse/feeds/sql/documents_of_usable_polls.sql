SELECT feed, poll_id, polled_at, unnest(documents) AS document
FROM (SELECT * FROM ${parsed_responses} QUALIFY bool_and(documents IS NOT NULL) OVER (PARTITION BY feed, poll_id))
