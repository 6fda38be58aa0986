SELECT
    station_id, station_name, disruption_date,
    count(*) AS daily_disruptions,
    count(DISTINCT disruption_type) AS disruption_types,
    count(DISTINCT category) AS categories
FROM ${stg_station_disruptions}
GROUP BY ALL
