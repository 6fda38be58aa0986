WITH station_disruptions AS (SELECT 0 AS id, * FROM ${accepted_disruption_rows})
SELECT * FROM ${mart_station_reliability}
