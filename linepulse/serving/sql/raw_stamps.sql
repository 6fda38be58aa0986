SELECT 'line_status' AS feed, ingested_at FROM line_status
UNION ALL SELECT 'line_arrivals', ingested_at FROM line_arrivals
UNION ALL SELECT 'station_disruptions', ingested_at FROM station_disruptions
