SELECT line_id, count(*) AS readings, avg(status_severity) AS avg_severity FROM ${stg_line_status} GROUP BY ALL
