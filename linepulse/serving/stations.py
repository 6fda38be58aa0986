"""Views of station reliability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.functions.text import clean_id
from linepulse.operators.ranking import with_position, with_rank
from linepulse.session import checkpoint

_RANKING_COLUMNS = (
    "station_id",
    "station_name",
    "total_disruptions",
    "avg_daily_disruptions",
    "disruption_rank",
    "reliability_grade",
)
_RANKING_ORDER = ("disruption_rank", "station_name", "station_id")


def rank_stations(reliability: DataFrame) -> DataFrame:
    """Rank all stations, most disrupted first, with a stable position for pagination."""
    return with_position(
        reliability.select(*_RANKING_COLUMNS), "table_position", _RANKING_ORDER
    )


def most_disrupted(reliability: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` most disrupted stations without a full sort."""
    top_stations = (
        reliability.select(*_RANKING_COLUMNS).orderBy(*_RANKING_ORDER).limit(top_n)
    )
    return top_stations.withColumn(
        "table_position",
        row_number().over(Window.orderBy(*_RANKING_ORDER)).cast("long"),
    )


def grade_monitored_stations(
    station_names: DataFrame,
    staged_disruptions: DataFrame,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Grade and rank all stations by reliability, best first, using reference names and keeping those with no disruptions."""
    disruption_counts = staged_disruptions.groupBy(
        col("station_id").alias("clean_id")
    ).agg(count("*").alias("notices"), F.max("_loaded_at").alias("last_disrupted_at"))
    total_disruptions = coalesce("notices", lit(0))
    graded = (
        station_names.withColumn("clean_id", clean_id("station_id"))
        .join(disruption_counts, "clean_id", "left")
        .select(
            "station_id",
            "station_name",
            total_disruptions.alias("total_disruptions"),
            "last_disrupted_at",
            scoring.reliability_grade(total_disruptions).alias("reliability_grade"),
        )
    )
    return with_rank(
        checkpoint(graded), "reliability_rank", "total_disruptions", highest_first=False
    )
