SELECT
    station_id, station_name,
    count(disruption_date) AS days_with_disruptions,
    sum(daily_disruptions)::BIGINT AS total_disruptions,
    ((200 * total_disruptions + count(*)) // (2 * count(*))) / 100 AS avg_daily_disruptions,
    max(daily_disruptions) AS max_daily_disruptions,
    rank() OVER (ORDER BY total_disruptions DESC) AS disruption_rank,
    if(total_disruptions <= 5, 'Good', if(total_disruptions <= 15, 'Fair', 'Poor')) AS reliability_grade
FROM ${station_daily_disruptions}
GROUP BY station_id, station_name
