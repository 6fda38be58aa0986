WITH hours AS (
    SELECT line_id, ingested_hour, avg(status_severity) AS avg_severity FROM ${dated_readings} GROUP BY ALL
), baselines AS (
    SELECT
        this.*,
        count(*) AS baseline_hours,
        avg(earlier.avg_severity) AS baseline_mean,
        stddev_samp(earlier.avg_severity) AS baseline_stddev
    FROM hours AS this
    JOIN hours AS earlier
        ON earlier.line_id = this.line_id
        AND epoch(this.ingested_hour) - epoch(earlier.ingested_hour) BETWEEN 3600 AND 168 * 3600
    GROUP BY ALL
    HAVING count(*) >= 12 AND min(earlier.avg_severity) < max(earlier.avg_severity)
)
SELECT *, (avg_severity - baseline_mean) / baseline_stddev AS z_score FROM baselines WHERE z_score > 3
