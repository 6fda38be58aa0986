SELECT
    listed.station_id, listed.station_name,
    count(notice.id) AS total_disruptions,
    max(notice._loaded_at) AS last_disrupted_at,
    if(total_disruptions = 0, 'Excellent',
        if(total_disruptions <= 5, 'Good', if(total_disruptions <= 15, 'Fair', 'Poor'))) AS reliability_grade,
    rank() OVER (ORDER BY total_disruptions) AS reliability_rank
FROM station_names AS listed
LEFT JOIN ${stg_station_disruptions} AS notice ON notice.station_id = lower(trim(listed.station_id, ' '))
GROUP BY listed.station_id, listed.station_name
