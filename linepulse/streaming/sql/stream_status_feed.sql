WITH line_status AS (SELECT 0 AS id, * FROM ${valid_status_rows})
SELECT * FROM ${mart_disruption_trends}
