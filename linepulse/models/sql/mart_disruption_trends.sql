WITH line_days AS (
    SELECT
        ingested_date AS trend_date, line_id, line_name,
        count(*) AS n,
        sum(status_severity) AS total,
        max(status_severity) AS peak,
        count(*) FILTER (status_severity > 6) AS disrupted,
        count(DISTINCT disruption_category) AS categories,
        row_number() OVER (PARTITION BY line_id ORDER BY ingested_date NULLS LAST, line_name) AS place
    FROM ${stg_line_status}
    GROUP BY ingested_date, line_id, line_name
)
SELECT
    this.trend_date, this.line_id, this.line_name,
    this.n AS total_readings,
    (sign(this.total) * ((200 * abs(this.total) + this.n) // (2 * this.n))) / 100 AS avg_severity,
    this.peak AS peak_severity,
    this.disrupted AS disrupted_readings,
    this.categories AS unique_categories,
    ((2000 * this.disrupted + this.n) // (2 * this.n)) / 10 AS disruption_rate_pct,
    earlier.total / earlier.n AS prev_day_severity,
    (
        sign(this.total * earlier.n - earlier.total * this.n)
        * ((200 * abs(this.total * earlier.n - earlier.total * this.n) + this.n * earlier.n)
            // (2 * this.n * earlier.n))
    ) / 100 AS severity_change
FROM line_days AS this
LEFT JOIN line_days AS earlier ON earlier.line_id = this.line_id AND earlier.place = this.place - 1
