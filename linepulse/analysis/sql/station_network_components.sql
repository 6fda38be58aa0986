WITH RECURSIVE neighbours AS MATERIALIZED ${station_neighbours},
reached (station_id, origin) AS (
    SELECT station_id, station_id FROM neighbours
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (station_id) WHERE origin < neighbour
), members AS (
    SELECT station_id, min(origin) AS network_id FROM reached GROUP BY ALL
)
SELECT
    station_id, network_id,
    count(*) OVER network AS network_stations,
    coalesce(sum(notices) OVER network, 0)::BIGINT AS network_disruptions
FROM members
LEFT JOIN (SELECT station_id, count(*) AS notices FROM ${stg_station_disruptions} GROUP BY ALL) USING (station_id)
WINDOW network AS (PARTITION BY network_id)
