WITH runs AS (
    SELECT midnight + to_minutes(unnest(range(5, 1440, 30))) AS as_of
    FROM (SELECT DISTINCT date_trunc('day', ingested_at) AS midnight FROM station_disruptions)
    WHERE midnight IS NOT NULL
), checked AS (
    SELECT
        as_of,
        count(id) AS row_count,
        EXISTS (FROM station_disruptions WHERE ingested_at <= as_of) AS ever_loaded,
        NOT EXISTS (FROM station_disruptions WHERE ingested_at <= as_of AND station_id IS NULL) AS no_null_station_ids
    FROM runs
    LEFT JOIN station_disruptions ON ingested_at BETWEEN as_of - INTERVAL 35 MINUTE AND as_of
    GROUP BY as_of
)
SELECT *, ever_loaded AND no_null_station_ids AS valid FROM checked
