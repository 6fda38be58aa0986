PIVOT (
    SELECT line_name, strftime(ingested_hour, 'h%H') AS cell, avg_severity
    FROM ${mart_line_performance}
    WHERE ingested_hour IS NOT NULL
)
ON cell IN (
    h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11,
    h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23
)
USING avg(avg_severity)
