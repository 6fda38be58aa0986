WITH history AS (
    SELECT * FROM station_disruptions WHERE station_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM ${accepted_disruption_rows}
)
SELECT * FROM (WITH station_disruptions AS (FROM history) SELECT * FROM ${mart_station_reliability})
WHERE EXISTS (FROM history WHERE ingested_at IS NOT NULL)
