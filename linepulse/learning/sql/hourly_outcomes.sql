-- Each line-hour that follows another, whether it was disrupted, and whether it lies in the last three dates.
WITH hours AS (SELECT line_id, ingested_hour, max(status_severity) > 6 AS disrupted FROM ${dated_readings} GROUP BY ALL)
SELECT this.*, this.ingested_hour::DATE >= (SELECT max(ingested_hour)::DATE - 2 FROM hours) AS held_out
FROM hours AS this
SEMI JOIN hours AS earlier
    ON earlier.line_id = this.line_id AND earlier.ingested_hour = this.ingested_hour - INTERVAL 1 HOUR
