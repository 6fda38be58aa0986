"""Run the built-in analysis queries against a warehouse's stored history instead of exported tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exists, isnull, lit

from linepulse.analysis import queries as analyses
from linepulse.functions.clock import utc_date
from linepulse.sources.exports import HISTORIES, SCHEMAS
from linepulse.sources.warehouse import Warehouse

ANALYSES = {
    name: member
    for name, member in vars(analyses).items()
    if getattr(member, "__module__", None) == analyses.__name__
}


def analyse(
    warehouse: Warehouse,
    analysis: str = "status_as_of",
    questions: DataFrame | None = None,
    **options: object,
) -> DataFrame:
    """Run one of `ANALYSES` on the current raw history without writing to the warehouse.

    `questions` holds the lookups for `status_as_of`. A feed that was never loaded is treated as empty.
    `options` are forwarded to the analysis.
    """
    if analysis == "status_as_of" and questions is None:
        raise ValueError("status_as_of needs questions")

    def read_history(feed: str) -> DataFrame:
        raw, schema = warehouse.raw(feed), SCHEMAS[feed]
        return (
            raw.read().select(*schema.names)
            if raw.exists
            else warehouse.spark.createDataFrame([], schema).limit(0)
        )

    tables = {feed: read_history(feed) for feed in HISTORIES}
    return ANALYSES[analysis](
        warehouse.spark, tables | {"status_lookups": questions}, **options
    )


def recompute_status_lookups(
    warehouse: Warehouse, results_df: DataFrame, version: int, with_texts: bool = True
) -> DataFrame:
    """Refresh `status_as_of` results that were computed at an earlier `version` of the status history.

    A result depends on the readings from its `status_at` (or the start of history if null) to its `asked_at`,
    and is recomputed if any date in that range has changed. `results_df` is read several times, so write it
    to storage first.
    """

    def depends_on_date(day: Column) -> Column:
        return (isnull("status_at") | (utc_date("status_at") <= day)) & (
            day <= utc_date("asked_at")
        )

    changed_dates = sorted(
        warehouse.raw("line_status").dates_changed_since(version) - {None}
    )
    is_stale = exists(
        lit(changed_dates).cast("array<date>"), depends_on_date
    ).eqNullSafe(True)
    lookups_df = results_df.filter(is_stale).select("lookup_id", "line_id", "asked_at")
    return results_df.filter(~is_stale).unionByName(
        analyse(warehouse, "status_as_of", lookups_df, with_texts=with_texts)
    )


def compare_lookup_results(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Join old and new results on `lookup_id` and flag severity changes in a `revised` column."""

    def prefix_result_columns(prefix: str) -> list[str]:
        return [
            f"status_at AS {prefix}_status_at",
            f"entries AS {prefix}_entries",
            f"status_severity AS {prefix}_severity",
        ]

    baseline_df = old_df.selectExpr(
        "lookup_id", "line_id", "asked_at", *prefix_result_columns("old")
    )
    joined_df = baseline_df.join(
        new_df.selectExpr("lookup_id", *prefix_result_columns("new")), "lookup_id"
    )
    return joined_df.selectExpr(
        "*", "old_severity IS DISTINCT FROM new_severity AS revised"
    )
