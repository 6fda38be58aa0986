WITH repaired AS (
    SELECT * REPLACE (
        coalesce(
            (SELECT min(station_name) FROM station_names WHERE lower(station_id) = lower(notice.station_id)),
            station_name
        ) AS station_name
    )
    FROM station_disruptions AS notice
)
SELECT * FROM (WITH station_disruptions AS (FROM repaired) SELECT * FROM ${mart_station_reliability})
