SELECT * FROM line_status
WHERE id < ALL (SELECT id FROM line_status WHERE ingested_at::DATE = (SELECT max(ingested_at)::DATE FROM line_status))
