-- The model figures once line performance covers only the sound readings among daily, each once.
WITH hourly AS (SELECT DISTINCT * REPLACE (0 AS id) FROM daily WHERE status_severity BETWEEN 0 AND 20)
SELECT * FROM ${model_figures}
