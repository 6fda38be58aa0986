"""The checks declared for each of the nine models."""

from linepulse.functions.scores import (
    BEST_SEVERITY,
    RELIABILITY_GRADES,
    SERVICE_BANDS,
    WORST_SEVERITY,
    out_of_range_sql,
)
from linepulse.quality.checks import Check, accepted_values, not_null, unique

DECLARED_CHECKS: dict[str, tuple[Check, ...]] = {
    "raw_line_status": (
        unique("id"),
        *not_null("id", "line_id", "status_severity", "ingested_at"),
    ),
    "raw_line_arrivals": (
        unique("id"),
        *not_null("id", "line_id", "station_id", "time_to_station"),
    ),
    "raw_station_disruptions": (unique("id"), *not_null("id", "station_id")),
    "stg_line_status": (
        unique("id"),
        *not_null("id", "line_id", "status_severity"),
        accepted_values("status_severity", range(BEST_SEVERITY, WORST_SEVERITY + 1)),
        Check("assert_status_severity_range", "status_severity", out_of_range_sql()),
    ),
    "stg_line_arrivals": (
        unique("id"),
        *not_null("id", "time_to_station_seconds"),
        Check(
            "assert_positive_wait_times",
            "time_to_station_seconds",
            "time_to_station_seconds <= 0",
        ),
    ),
    "stg_station_disruptions": (unique("id"), *not_null("id", "station_id")),
    "mart_line_performance": (
        *not_null("line_id", "health_score"),
        accepted_values("service_status", SERVICE_BANDS),
    ),
    "mart_station_reliability": (
        unique("station_id"),
        *not_null("station_id"),
        accepted_values("reliability_grade", RELIABILITY_GRADES),
    ),
    "mart_disruption_trends": (*not_null("trend_date", "line_id"),),
}

# Row-level checks for status readings. A reading with a null timestamp has no date partition to publish to.
READING_PUBLISH_CHECKS = (
    *(check for check in DECLARED_CHECKS["stg_line_status"] if not check.by_value),
    *not_null("_loaded_at"),
)
