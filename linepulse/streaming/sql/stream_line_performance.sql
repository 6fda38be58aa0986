SELECT * FROM ${mart_line_performance} WHERE ingested_hour IS NOT NULL
