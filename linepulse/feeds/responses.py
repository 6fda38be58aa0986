"""Deduplicate, parse and classify responses, and profile their payload fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    pmod,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from linepulse.functions.payload import parse_documents
from linepulse.operators.frames import figures, alias_expressions, union_with_label
from linepulse.operators.joins import with_group_totals

# Matches any JSON object, regardless of its value types.
GENERIC_DOCUMENT_SCHEMA = "map<string, string>"

# Responses are hashed by ID into this many buckets (the `lane` column). Entries are numbered within each bucket.
NUM_BUCKETS = 4096
_DUPLICATES_PER_TASK = 1000


def deduplicate_responses(
    responses: DataFrame, most_copies: int | None = None
) -> DataFrame:
    """Deduplicate responses by `response_id`, keeping the earliest.

    The result is partitioned by hash bucket (`lane`) and sorted within partitions, so later steps do not
    shuffle the payload. An extra map-side deduplication runs first only if a response has too many
    duplicates for one task. Detecting this skew takes a scan unless the caller passes `most_copies`,
    the maximum row count of any response.
    """

    def keep_earliest(df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("polled_at"))
        return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")

    if most_copies is None:
        most_copies = (
            figures(
                responses.groupBy("response_id").count(), copies="max(count)"
            ).copies
            or 0
        )
    if most_copies > _DUPLICATES_PER_TASK:
        responses = keep_earliest(responses, "response_id")
    bucketed = responses.withColumn(
        "lane", pmod(xxhash64("response_id"), lit(NUM_BUCKETS))
    ).repartition("lane")
    return keep_earliest(bucketed, "lane", "response_id")


def parse_responses(
    responses: DataFrame,
    document_type: str = GENERIC_DOCUMENT_SCHEMA,
    not_found_is_empty: bool = False,
    most_copies: int | None = None,
) -> DataFrame:
    """Deduplicate and parse responses, adding `outcome` and `documents` (null unless the outcome is 'ok')."""
    is_http_ok = col("http_status").eqNullSafe(200)
    outcome = (
        when((col("http_status") == 404) & not_found_is_empty, "not_found")
        .when(~is_http_ok, "http_error")
        .when(isnull("documents"), "malformed")
        .otherwise("ok")
    )
    return (
        deduplicate_responses(responses, most_copies)
        .withColumn(
            "documents", when(is_http_ok, parse_documents(col("body"), document_type))
        )
        .withColumn("outcome", outcome)
    )


def response_outcomes(parsed_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return each response's feed, outcome and document count, with the total for its poll.

    The total is null if any response in the poll failed.
    """
    document_count = (
        when(col("outcome") == "not_found", 0)
        .otherwise(array_size("documents"))
        .cast("long")
    )
    responses = union_with_label(parsed_by_feed, "feed")
    counts = responses.select(
        "feed", "response_id", "poll_id", "outcome", document_count.alias("documents")
    )
    poll_total = when(count("documents") == count("*"), F.sum("documents"))
    with_totals = with_group_totals(
        counts, ["feed", "poll_id"], spread_by="response_id", poll_documents=poll_total
    )
    return with_totals.select(*counts.columns, "poll_documents")


def field_profile(parsed_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return populated, null and missing counts and first and last seen times per feed and top-level key.

    There are few distinct document shapes, so documents are aggregated by shape before their keys are exploded.
    """
    shape_counts = (
        union_with_label(parsed_by_feed, "feed")
        .select("feed", "polled_at", explode_outer("documents").alias("document"))
        .groupBy(
            "feed",
            map_keys("document").alias("keys"),
            transform(map_values("document"), isnotnull).alias("fills"),
        )
        .agg(
            *alias_expressions(
                {
                    "documents": "count(document)",
                    "first_seen": "min(polled_at)",
                    "last_seen": "max(polled_at)",
                }
            )
        )
    )
    # For duplicate keys, use the last value.
    is_populated = expr(
        "get(reverse(fills), int(array_position(reverse(keys), field)) - 1)"
    )

    def count_documents_if(condition: Column) -> Column:
        return F.sum(when(condition, col("documents")).otherwise(0))

    field_stats = (
        shape_counts.select(
            "*", posexplode_outer(array_distinct("keys")).alias("place", "field")
        )
        .groupBy("feed", "field")
        .agg(
            count_documents_if(is_populated).alias("filled_docs"),
            count_documents_if(~is_populated).alias("null_docs"),
            # Count each document once, under its first key (null if it has none), so these sum to the feed total.
            count_documents_if(coalesce("place", lit(0)) == 0).alias("led"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    absent_docs = expr("all_docs - filled_docs - null_docs").alias("absent_docs")
    return (
        with_group_totals(field_stats, ["feed"], spread_by="field", all_docs="sum(led)")
        .filter(col("field").isNotNull())
        .select(
            "feed",
            "field",
            "filled_docs",
            "null_docs",
            absent_docs,
            "first_seen",
            "last_seen",
        )
    )
