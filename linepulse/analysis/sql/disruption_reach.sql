WITH RECURSIVE neighbours AS MATERIALIZED ${station_neighbours},
disrupted AS (
    SELECT station_id FROM ${dated_notices} QUALIFY ingested_at >= max(ingested_at) OVER () - INTERVAL 35 MINUTE
), reached (station_id, stops_away, nearest_disrupted) USING KEY (station_id) AS (
    SELECT DISTINCT station_id, 0, station_id FROM disrupted
    UNION ALL
    SELECT neighbour, min(stops_away) + 1, min(nearest_disrupted)
    FROM reached
    JOIN neighbours USING (station_id)
    WHERE neighbour NOT IN (SELECT station_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM (SELECT DISTINCT station_id FROM neighbours) LEFT JOIN reached USING (station_id)
