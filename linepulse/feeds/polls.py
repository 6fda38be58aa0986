"""Convert responses to raw rows. Ingestion is all-or-nothing per poll: any error rejects the whole poll."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
)

from linepulse.feeds.feed import Feed
from linepulse.feeds.responses import parse_responses
from linepulse.operators.frames import alias_expressions
from linepulse.operators.joins import lookup_join
from linepulse.session import checkpoint


def extract_poll_metadata(responses: DataFrame) -> DataFrame:
    """Return each poll's latest timestamp and maximum number of `copies` of a response, without parsing bodies."""
    response_stats = responses.groupBy("poll_id", "response_id").agg(
        *alias_expressions({"at": "min(polled_at)", "copies": "count(*)"})
    )
    return response_stats.groupBy("poll_id").agg(
        *alias_expressions({"polled_at": "max(at)", "copies": "max(copies)"})
    )


def entries_of(
    feed: Feed, responses: DataFrame, most_copies: int | None = None
) -> DataFrame:
    """Deduplicate, parse and flatten responses to one row per entry.

    `position` is the entry's index in its response, and `serial` is its index in its hash bucket (`lane`).
    `row` holds the payload columns, or is null if the entry is filtered out. `fault` is the reason the
    entry or its response rejects the poll. A response without entries yields one placeholder row.
    """
    parsed = parse_responses(
        responses, feed.document_type, feed.not_found_is_empty, most_copies
    )
    response_error = when(
        col("outcome").isin("http_error", "malformed"), col("outcome")
    )
    passes_filter = col("position").isNotNull() & expr(feed.keep)
    payload_cols = [
        column for column in feed.schema.names if column not in ("id", "ingested_at")
    ]
    return feed.flatten(parsed.withColumn("fault", response_error)).select(
        "poll_id",
        "response_id",
        "polled_at",
        "position",
        "lane",
        expr("entries_before + position AS serial"),
        least(
            "fault",
            when(passes_filter, concat(lit("null_"), first_null_column(feed.required))),
        ).alias("fault"),
        when(passes_filter, struct(*payload_cols)).alias("row"),
    )


def first_null_column(columns: tuple[str, ...]) -> Column:
    """Return the name of the first null column in `columns`, or null if there is none."""
    return coalesce(
        *(when(isnull(column), column) for column in columns), lit(None).cast("string")
    )


def summarise_polls(feed: Feed, entries: DataFrame) -> DataFrame:
    """Return one row per poll with its latest timestamp, row counts and feed-specific measures.

    For a poll with errors, `rejected_for` is the first `fault` in alphabetical order.
    """
    is_accepted = count("fault") == 0
    return entries.groupBy("poll_id").agg(
        F.max("polled_at").alias("polled_at"),
        F.min("fault").alias("rejected_for"),
        count("position").alias("entries"),
        when(is_accepted, count("row")).otherwise(0).alias("rows_inserted"),
        when(is_accepted, count("position") - count("row"))
        .otherwise(0)
        .alias("rows_filtered"),
        when(is_accepted, F.min(when(col("row").isNotNull(), col("polled_at")))).alias(
            "first_row_at"
        ),
        *alias_expressions(feed.poll_measures),
    )


def validate_polls(
    feed: Feed, polls: DataFrame, history_start: datetime | None
) -> DataFrame:
    """Set each poll's `failed_checks`, in alphabetical order, and its `outcome`: valid, invalid or rejected."""
    failures = [
        when(~expr(predicate).eqNullSafe(True), name)
        for name, predicate in sorted(feed.poll_checks.items())
    ]
    failed_checks = col("failed_checks")
    return (
        polls.withColumn("history_start", lit(history_start).cast("timestamp"))
        .withColumn(
            "failed_checks", when(isnull("rejected_for"), concat_ws(",", *failures))
        )
        .withColumn(
            "outcome",
            when(failed_checks.isNull(), "rejected")
            .when(failed_checks == "", "valid")
            .otherwise("invalid"),
        )
        .drop("history_start")
    )


def build_raw_rows(
    entries: DataFrame,
    overrides: DataFrame,
    id_offset: int = 0,
    max_entries: int = 2**48,
) -> DataFrame:
    """Build raw rows from `entries`, appending `poll_id` and `poll_valid`.

    Polls are valid unless `overrides` gives their `outcome`: 'invalid' flags their rows, and any other
    value excludes them. Listing only these polls keeps the lookup side of the join small.

    IDs need no join because each hash bucket (`lane`) has its own range. They are deterministic and
    unique, whereas hashed IDs would start to collide at a few billion rows. IDs exceed `id_offset`
    by at most `NUM_BUCKETS * max_entries`.
    """
    retained_entries = entries.filter(col("row").isNotNull())
    row_id = col("lane") * max_entries + col("serial") + (id_offset + 1)
    return (
        lookup_join(
            retained_entries,
            overrides.select("poll_id", "outcome"),
            ["poll_id"],
            spread_by="serial",
        )
        .filter("outcome IS NULL OR outcome = 'invalid'")
        .withColumn("id", row_id)
        .selectExpr(
            "id",
            "row.*",
            "polled_at AS ingested_at",
            "poll_id",
            "outcome IS NULL AS poll_valid",
        )
    )


def ingest(feed: Feed, responses: DataFrame) -> DataFrame:
    """Convert `responses` to raw rows with their `poll_id`, without writing to the warehouse."""
    entries = checkpoint(entries_of(feed, responses))
    rejected_polls = (
        entries.filter("fault IS NOT NULL")
        .selectExpr("poll_id", "'rejected' AS outcome")
        .distinct()
    )
    return build_raw_rows(entries, checkpoint(rejected_polls)).select(
        "id", "poll_id", *feed.schema.names[1:]
    )
