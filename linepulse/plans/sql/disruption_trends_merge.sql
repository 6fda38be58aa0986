WITH old_rows AS ${status_before_last_date}
SELECT
    merged.*,
    if(was.line_id IS NULL, 'inserted', if(was IS DISTINCT FROM merged, 'updated', 'unchanged')) AS change_type
FROM ${mart_disruption_trends} AS merged
LEFT JOIN (WITH line_status AS (FROM old_rows) SELECT * FROM ${mart_disruption_trends}) AS was
    ON was.line_id = merged.line_id
    AND was.line_name = merged.line_name
    AND was.trend_date IS NOT DISTINCT FROM merged.trend_date
