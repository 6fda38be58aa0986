"""Health scores, rates and grades, with exact rounding."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    when,
)

# Severity codes are ordered from best to worst.
BEST_SEVERITY, WORST_SEVERITY = 0, 20

# Names of the service bands and station grades, best first.
SERVICE_BANDS = ("Good", "Minor Issues", "Severe Disruption", "Suspended")
RELIABILITY_GRADES = ("Excellent", "Good", "Fair", "Poor")


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero to `decimals` places. Division by zero returns null.

    Uses integer division because a floating-point quotient can fall just below a half and round the
    wrong way, which could change the service band.
    """
    scale = 10**decimals
    divisor = nullif(denominator * 2, lit(0))
    scaled_ratio = call_function(
        "div", F.abs(numerator) * (2 * scale) + denominator, divisor
    )
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, to one decimal place, or null if `total` is 0."""
    return rounded_ratio(part * 100, total, 1)


def out_of_range_sql(severity_col: str = "status_severity") -> str:
    """Return a SQL predicate for a severity outside the valid range. It evaluates to null for a null severity."""
    return f"({severity_col} < {BEST_SEVERITY} OR {severity_col} > {WORST_SEVERITY})"


def _first_matching_label(labels: tuple[str, ...], conditions: list[Column]) -> Column:
    """Return the label of the first true condition, falling back to the last label."""
    return coalesce(
        *(when(condition, label) for condition, label in zip(conditions, labels)),
        lit(labels[-1]),
    )


@dataclass(frozen=True)
class Scoring:
    """Thresholds for converting severities and counts into scores, bands and grades."""

    disrupted_above: int = 6
    points_per_severity: int = 5
    band_floors: tuple[int, int, int] = (80, 50, 20)
    grade_ceilings: tuple[int, int, int] = (0, 5, 15)

    def is_disrupted(self, severity: Column) -> Column:
        return severity > self.disrupted_above

    def health_score(self, severity_total: Column, reading_count: Column) -> Column:
        """Return 100 minus the mean severity penalty, rounded to one decimal place and clamped to 0..100."""
        score = rounded_ratio(
            reading_count * 100 - severity_total * self.points_per_severity,
            reading_count,
            1,
        )
        return least(greatest(score, lit(0.0)), lit(100.0))

    def service_band(self, score: Column) -> Column:
        return _first_matching_label(
            SERVICE_BANDS, [score >= floor for floor in self.band_floors]
        )

    def reliability_grade(self, disruptions: Column) -> Column:
        return _first_matching_label(
            RELIABILITY_GRADES,
            [disruptions <= ceiling for ceiling in self.grade_ceilings],
        )


DEFAULT_SCORING = Scoring()
