"""Time-series operations per key: run detection, as-of joins and interval overlaps.

A window partitioned by key alone would put the trunk line's entire history into one task. To avoid
this skew, every row-level window is partitioned by key and time bucket. Bucket boundaries are handled
in a separate step over at most two rows per key and bucket, so its size is bounded by the time range.

The bucket always precedes the key because Spark sorts much faster on a leading numeric column than on a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from linepulse.functions.clock import DAY, HOUR, micros_between, bucket_index
from linepulse.operators.frames import alias_expressions, union_all

# Bucket size as a multiple of the lookahead or lookback horizon. Rows within one horizon of a
# bucket boundary are replicated into the adjacent bucket.
_HORIZONS_PER_SLICE = 8


def runs(
    df: DataFrame, keys: Sequence[str], at: str, value: Column, peak_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same non-null `value` into runs (gaps and islands).

    `df` must have one row per key and timestamp. Each run has its `value`, `first_at`, `last_at`,
    row count (`instants`), maximum of `peak_col` (`peak`), the preceding run's value (`previous`) and
    the next run's start (`next_at`). The last two are null for a key's first and last run respectively.
    """
    return merge_runs(hourly_runs(df, keys, at, value, peak_col), keys)


def hourly_runs(
    df: DataFrame, keys: Sequence[str], at: str, value: Column, peak_col: str
) -> DataFrame:
    """Compute `runs` independently within each clock hour."""
    points_df = df.select(
        *keys,
        value.alias("value"),
        col(at).alias("first_at"),
        col(at).alias("last_at"),
        lit(1).alias("instants"),
        col(peak_col).alias("peak"),
    )
    null_cols = {
        "previous": lit(None).cast(points_df.schema["value"].dataType),
        "next_at": lit(None).cast("timestamp"),
    }
    return merge_runs(points_df.withColumns(null_cols), keys, HOUR)


def merge_runs(
    runs_df: DataFrame, keys: Sequence[str], bucket_size: int | None = None
) -> DataFrame:
    """Merge runs from smaller time buckets within larger buckets, or across each key's full history.

    A run with both `previous` and `next_at` set is final and gets its own window partition. Only the
    first and last run of each smaller bucket are candidates for merging.
    """
    is_final = col("previous").isNotNull() & col("next_at").isNotNull()
    bucket_cols = (
        {"_slice": bucket_index("first_at", bucket_size)} if bucket_size else {}
    )
    partition_cols = {**bucket_cols, "_apart": when(is_final, col("first_at"))}
    window = Window.partitionBy(*bucket_cols, *keys, "_apart").orderBy("first_at")
    previous_value = lag("value").over(window)
    return (
        runs_df.withColumns(partition_cols)
        .withColumns(
            {
                "_opens": col("previous").isNotNull()
                | ~previous_value.eqNullSafe(col("value")),
                "previous": coalesce("previous", previous_value),
                "next_at": coalesce("next_at", lead("first_at").over(window)),
            }
        )
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, *partition_cols, "_run", "value")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("instants").alias("instants"),
            F.max("peak").alias("peak"),
            min_by("previous", "first_at").alias("previous"),
            max_by("next_at", "first_at").alias("next_at"),
        )
        .drop(*partition_cols, "_run")
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    at: str,
    horizon: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a `next` struct with `at` and `columns` from the key's next row, if that row is within `horizon`.

    `df` must have one row per key and timestamp.
    """
    bucket_size = horizon * _HORIZONS_PER_SLICE
    next_row = lead(struct(at, *columns)).over(
        Window.partitionBy("_slice", *keys).orderBy(at)
    )
    return (
        df.withColumn("_slice", _explode_slices(at, bucket_size, -horizon))
        .withColumn("next", next_row)
        .filter(col("_slice") == bucket_index(at, bucket_size))
        .withColumn(
            "next", when(micros_between(at, f"next.{at}") <= horizon, col("next"))
        )
        .drop("_slice")
    )


def as_of(
    lookups_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    lookup_at: str,
    at: str,
    value: str,
) -> DataFrame:
    """As-of join lookups to states, adding the key's latest `value` at or before `lookup_at` as `answer`.

    `answer` is null if there is no match. `value` must increase with `at`, and neither may be null.
    Only states in hours that contain a lookup are sorted. Other hours contribute only their last state,
    and dates without lookups shuffle only their last state. `lookups_df` is read several times and
    duplicate lookups go to the same task, so deduplicate and checkpoint it first.
    """
    probe_df = _as_lookup_rows(lookups_df, lookup_at, HOUR)
    is_lookup_date = matches_dates_in("_at", lookups_df, lookup_at)
    history_df = states_df.select(
        *keys,
        *alias_expressions(
            {"_at": at, "_slice": bucket_index(at, HOUR), "answer": value}
        ),
    )
    same_hour_df = (
        history_df.filter(is_lookup_date)
        .join(probe_df, ["_slice", *keys], "left_semi")
        .distinct()
    )
    first_hour = bucket_index("_at", DAY) * (DAY // HOUR)
    rebucketed_df = history_df.withColumn(
        "_slice", when(is_lookup_date, col("_slice")).otherwise(first_hour)
    )
    carry_forward_df = _carry_forward_rows(
        union_all([probe_df, rebucketed_df]), keys, "answer", needed_by=col("_asks")
    )
    latest_value = F.max("answer").over(
        _cumulative_slice_window(keys, ["_at", "_asks"], Window.currentRow)
    )
    filled_df = union_all([probe_df, same_hour_df, carry_forward_df]).withColumn(
        "answer", latest_value
    )
    return filled_df.filter("_asks").select(*lookups_df.columns, "answer")


def matches_dates_in(at: str, df: DataFrame, column: str) -> Column:
    """Return a predicate that is true when `at` has the same UTC date as any timestamp in `df[column]`.

    The distinct dates are collected to the driver, at most one value per calendar day.
    """
    days = (
        df.select(bucket_index(column, DAY).alias("day")).dropna().distinct().collect()
    )
    return bucket_index(at, DAY).isin([row.day for row in days])


def as_of_within(
    lookups_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    lookup_at: str,
    at: str,
    value: str,
    horizon: int,
) -> DataFrame:
    """Join like `as_of`, but ignore states more than `horizon` older than the lookup.

    `value` need not increase with `at`, but `states_df` must have one row per key and timestamp.
    """
    bucket_size = horizon * _HORIZONS_PER_SLICE
    history_df = states_df.select(
        *keys,
        *alias_expressions(
            {
                "_at": at,
                "_slice": _explode_slices(at, bucket_size, horizon),
                "answer": value,
            }
        ),
    )
    window = _cumulative_slice_window(keys, ["_at", "_asks"], Window.currentRow)
    matched_at = F.max(when(isnull("_asks"), col("_at"))).over(window)
    latest_value = when(
        micros_between(matched_at, "_at") <= horizon,
        last("answer", ignorenulls=True).over(window),
    )
    filled_df = union_all(
        [_as_lookup_rows(lookups_df, lookup_at, bucket_size), history_df]
    ).withColumn("answer", latest_value)
    return filled_df.filter("_asks").select(*lookups_df.columns, "answer")


def build_overlap_edges(
    intervals_df: DataFrame, keys: Sequence[str], start: str, end: str, id_col: str
) -> DataFrame:
    """Return edges (`a`, `b`) between interval IDs whose connected components are the chains of overlaps.

    Intervals with the same key overlap if they share a timestamp, endpoints included. Each interval is
    linked only to the preceding one with the latest end, giving at most one edge per interval instead of all pairs.
    """
    bucketed_df = intervals_df.withColumns(
        {"_slice": bucket_index(start, HOUR), "_far": struct(end, id_col)}
    )
    latest_ending = F.max("_far").over(
        _cumulative_slice_window(keys, [start, id_col], -1)
    )
    return (
        union_all(
            [
                bucketed_df,
                _carry_forward_rows(bucketed_df, keys, "_far", needed_by=lit(True)),
            ]
        )
        .withColumn("_far", latest_ending)
        .filter(col(f"_far.{end}") >= col(start))
        .select(col(f"_far.{id_col}").alias("a"), col(id_col).alias("b"))
    )


def _explode_slices(at: str, bucket_size: int, offset: int) -> Column:
    """Emit one row for the bucket containing `at`, and a second if `at` plus `offset` falls in another bucket."""
    shifted_bucket = bucket_index(
        f"timestamp_micros(unix_micros({at}) + {offset})", bucket_size
    )
    return explode(sequence(bucket_index(at, bucket_size), shifted_bucket))


def _as_lookup_rows(df: DataFrame, lookup_at: str, bucket_size: int) -> DataFrame:
    return df.withColumns(
        {
            "_at": col(lookup_at),
            "_slice": bucket_index(lookup_at, bucket_size),
            "_asks": lit(True),
        }
    )


def _carry_forward_rows(
    df: DataFrame, keys: Sequence[str], value: str, needed_by: Column
) -> DataFrame:
    """Return the maximum `value` over earlier buckets for each key and bucket with a row matching `needed_by`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_max_df = df.groupBy(*keys, "_slice").agg(
        F.max(value).alias(value), bool_or(needed_by).alias("_needed")
    )
    return (
        bucket_max_df.withColumn(value, F.max(value).over(preceding_window))
        .filter("_needed")
        .drop("_needed")
    )


def _cumulative_slice_window(
    keys: Sequence[str], order_cols: Sequence[str], frame_end: int
) -> WindowSpec:
    """Return a cumulative window per bucket and key, ending at `frame_end`.

    Nulls sort first, so a carry-forward row precedes all other rows.
    """
    return (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
