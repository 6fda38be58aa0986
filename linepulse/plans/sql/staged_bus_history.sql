WITH no_history AS (FROM line_arrivals LIMIT 0)
SELECT * FROM (
    WITH line_arrivals AS (FROM no_history), arrival_responses AS (FROM bus_responses)
    SELECT * FROM ${staged_arrival_history}
)
