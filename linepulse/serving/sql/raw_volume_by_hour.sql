SELECT date_trunc('hour', ingested_at) AS hour, count(*) AS row_count FROM line_status GROUP BY ALL
