WITH listed AS (
    SELECT lower(trim(station_id, ' ')) AS code, min(station_name) AS name FROM station_names GROUP BY ALL
), notices AS (
    SELECT lower(trim(station_id, ' ')) AS code, station_name, description
    FROM station_disruptions
    WHERE station_id IS NOT NULL
)
SELECT
    code AS station_id,
    count(*) AS notices,
    count(DISTINCT station_name) AS distinct_names,
    count(*) FILTER (station_name <> '' AND station_name = description) AS advisory_rows,
    name AS listed_name,
    count(name) FILTER (station_name IS DISTINCT FROM name) AS mismatch_rows,
    max(length(station_name))::INTEGER AS longest_name
FROM notices
LEFT JOIN listed USING (code)
GROUP BY code, name
HAVING distinct_names > 1 OR advisory_rows > 0 OR mismatch_rows > 0
