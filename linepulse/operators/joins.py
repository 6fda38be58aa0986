"""Skew-resistant joins for data with hot keys, such as a hub station or a trunk line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linepulse.operators.frames import figures, alias_expressions
from linepulse.session import checkpoint

ROWS_PER_TASK = 2_000_000
ROWS_PER_FAN_OUT = 256
MAX_BROADCAST_BYTES = 64 * 2**20

# Hash table overhead per row and per field, excluding string data.
_ROW_BYTES, _FIELD_BYTES = 48, 8
# The size of an array, map or struct is estimated from its string representation.
_NESTED_BYTES_PER_CHARACTER = 4
_COARSENING_FACTOR = 1024


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join `lookup` to `facts`, splitting each hot key into salt buckets of about `rows_per_task` rows."""
    salted_facts, salted_lookup = add_salt(facts, lookup, on, spread_by, rows_per_task)
    return salted_facts.join(salted_lookup, [*on, "_salt"], "left").drop("_salt")


def fan_out_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join with salting, for when each row has many matches in `right_df` and output size dominates the cost."""
    salted_dfs = add_salt(rows, right_df, on, spread_by, ROWS_PER_FAN_OUT)
    keys = [*on, "_salt"]
    # Use a fixed partition count, because Spark would otherwise base it on the small input.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left, salted_right = (
        df.repartition(num_partitions, *keys) for df in salted_dfs
    )
    return salted_left.join(salted_right, keys, "left").drop("_salt")


def add_salt(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    rows_per_piece: int,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with a `_salt` column to add to the join key.

    Rows are bucketed by the hash of `spread_by`, so the salt is deterministic across task retries. Only
    the lookup rows of hot keys are replicated. Every hot key is split, however many there are: the hot key
    table is broadcast if its estimated size is within `max_bytes`, and is otherwise joined with a coarser salt.
    """
    count_column = f"_pieces_of_{rows_per_piece}"
    bucket_counts = facts.groupBy(*on).agg(
        ceil(count("*") / rows_per_piece).alias(count_column)
    )
    hot_keys = checkpoint(bucket_counts.filter(col(count_column) > 1))
    if _estimate_size_bytes(hot_keys) <= max_bytes:
        hot_keys = broadcast(hot_keys)
        facts_with_counts = facts.join(hot_keys, list(on), "left")
    else:
        coarse_facts, coarse_keys = add_salt(
            facts,
            hot_keys,
            on,
            spread_by,
            rows_per_piece * _COARSENING_FACTOR,
            max_bytes,
        )
        facts_with_counts = coarse_facts.join(coarse_keys, [*on, "_salt"], "left")
    num_buckets = coalesce(count_column, lit(1))
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = array_contains(array(*(isnull(column) for column in on)), True)
    salt = when(has_null_key, xxhash64(spread_by)).otherwise(
        pmod(xxhash64(spread_by), num_buckets)
    )
    salted_lookup = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return facts_with_counts.withColumn("_salt", salt).drop(
        count_column
    ), salted_lookup.drop(count_column)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join `lookup` to `facts`, using a broadcast join if it fits in `max_bytes` and a salted join otherwise."""
    if fits_broadcast(lookup, max_bytes):
        return facts.join(broadcast(lookup), list(on), "left")
    return salted_join(facts, lookup, on, spread_by)


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated hash table size of `rows` is within `max_bytes`."""
    return _estimate_size_bytes(rows) <= max_bytes


def latest_rows_per_key(
    rows: DataFrame, keys: Sequence[str], order_column: str, spread_by: str
) -> DataFrame:
    """Return the rows with the highest `order_column` per key, or all of a key's rows if its values are all null.

    This scans `rows` twice but avoids a sort, which makes it a cheap prefilter when deduplicating by key.
    """
    max_per_key = checkpoint(
        rows.groupBy(*keys).agg(F.max(order_column).alias("_newest"))
    )
    return (
        lookup_join(rows, max_per_key, keys, spread_by)
        .filter(f"{order_column} <=> _newest")
        .select(*rows.columns)
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **totals: Column | str
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never shuffles a whole group into one task."""
    rows = checkpoint(rows)
    return lookup_join(
        rows, rows.groupBy(*keys).agg(*alias_expressions(totals)), keys, spread_by
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    size_exprs = [
        f"coalesce(octet_length(string({name})), 0) * {1 if dtype == 'string' else _NESTED_BYTES_PER_CHARACTER}L"
        for name, dtype in rows.dtypes
        if dtype == "string" or "<" in dtype
    ]
    row_bytes = " + ".join(
        [f"{_ROW_BYTES + _FIELD_BYTES * len(rows.columns)}L", *size_exprs]
    )
    return figures(rows, size=f"sum({row_bytes})").size or 0
