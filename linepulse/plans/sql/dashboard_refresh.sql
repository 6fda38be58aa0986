SELECT
    count(*) AS lines_monitored,
    count(*) FILTER (service_status <> 'Good') AS lines_with_issues,
    (SELECT count(*) FROM line_status) AS status_rows,
    (SELECT count(*) FROM ${mart_station_reliability}) AS stations_listed
FROM ${latest_line_performance}
