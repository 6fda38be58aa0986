SELECT
    * EXCLUDE (days_with_disruptions, max_daily_disruptions),
    row_number() OVER (ORDER BY disruption_rank, station_name, station_id) AS table_position
FROM ${mart_station_reliability}
