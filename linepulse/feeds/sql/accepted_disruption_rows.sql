-- The raw rows that the disruption responses give, without their ids.
SELECT * EXCLUDE (kept, faulty) FROM ${disruption_entries} QUALIFY NOT bool_or(faulty) OVER (PARTITION BY poll_id)
