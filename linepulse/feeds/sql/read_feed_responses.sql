SELECT *, if(count(documents) OVER poll = count(*) OVER poll, sum(documents) OVER poll, NULL)::BIGINT AS poll_documents
FROM (SELECT feed, response_id, poll_id, outcome, len(documents) AS documents FROM ${parsed_responses})
WINDOW poll AS (PARTITION BY feed, poll_id)
