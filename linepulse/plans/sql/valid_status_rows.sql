SELECT * FROM ${accepted_status_rows} QUALIFY bool_and(status_severity BETWEEN 0 AND 20) OVER (PARTITION BY poll_id)
