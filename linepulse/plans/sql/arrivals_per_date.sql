SELECT
    ingested_at::DATE AS ingested_date,
    count(*) AS row_count,
    min(id) AS first_id,
    max(id) AS last_id,
    sum(time_to_station)::BIGINT AS seconds_total
FROM line_arrivals
GROUP BY ALL
