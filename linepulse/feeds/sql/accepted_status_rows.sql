-- The raw rows that the status responses give, without their ids.
SELECT * EXCLUDE (kept, faulty) FROM ${status_entries} QUALIFY kept AND NOT bool_or(faulty) OVER (PARTITION BY poll_id)
