SELECT trim(description, ' ') AS advisory, count(*) AS notices, (sum(count(*)) OVER ())::BIGINT AS total_notices
FROM ${stg_station_disruptions}
WHERE advisory <> ''
GROUP BY advisory
QUALIFY 200 * notices >= total_notices
