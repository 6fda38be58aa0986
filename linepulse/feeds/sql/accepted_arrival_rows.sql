-- The raw rows that the arrival responses give, without their ids.
SELECT * EXCLUDE (kept, faulty) FROM ${arrival_entries} QUALIFY kept AND NOT bool_or(faulty) OVER (PARTITION BY poll_id)
