"""Global ranks and row numbers, computed without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from linepulse.session import checkpoint


def with_rank(
    df: DataFrame,
    output_column: str,
    value_column: str,
    *,
    highest_first: bool = True,
    within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by the non-null `value_column`. Ties share a rank and leave a gap after it.

    Only the histogram of values is sorted and broadcast, so `value_column` must have low cardinality.
    A one-decimal score has at most 1,001 distinct values. Counts that sum to n have at most sqrt(2n), which is
    1.4 million for a trillion rows.
    """
    window = Window.partitionBy(*within).orderBy(
        desc(value_column) if highest_first else asc(value_column)
    )
    ranks_df = (
        df.groupBy(*within, value_column)
        .agg(count("*").alias("_ties"))
        .select(
            *within,
            value_column,
            (F.sum("_ties").over(window) - col("_ties") + 1).alias(output_column)
        )
    )
    return df.join(broadcast(ranks_df), [*within, value_column], "left").select(
        *df.columns, output_column
    )


def with_position(
    df: DataFrame, output_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition; the offsets, one row per
    partition, are broadcast. Range bounds come from a sample, so the sorted rows are checkpointed
    to give both steps the same partitioning.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select("_range", (cumulative_count - col("_last")).alias("_offset"))
    )
    row_number = (col("_serial") + col("_offset")).alias(output_column)
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number
    )
