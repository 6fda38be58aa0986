"""Rolling mean and standard deviation, with a per-row cost that is independent of the window size.

Spark recomputes a sliding frame for every row but aggregates an expanding frame incrementally. When
the ordering column is split into window-sized blocks, each window is a suffix of one block plus a prefix
of the next: two expanding frames. Their moments are then merged, which avoids the precision loss that
subtracting running sums causes after an outlier (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def with_trailing_moments(
    df: DataFrame, keys: Sequence[str], step_col: str, value_col: str, window_size: int
) -> DataFrame:
    """Add a `moments` struct with the rolling count (`size`), `mean` and sample `stddev` of `value_col`.

    The window covers the key's previous `window_size` steps, and `step_col` must hold integers.
    `stddev` is null unless the window contains at least two distinct values.
    """
    block = floor(col(step_col) / window_size)
    prefix_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(step_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def compute_suffix_moments(parity: int) -> Column:
        """Pair each block of this parity with the previous block and aggregate the latter's suffix in reverse order."""
        pair_window = Window.partitionBy(
            shiftright(col("_block") + 1 - parity, 1), *keys
        ).orderBy(-col(step_col))
        previous_block_value = when(pmod("_block", lit(2)) != parity, col(value_col))
        return _moments(
            previous_block_value,
            pair_window.rangeBetween(Window.unboundedPreceding, window_size),
        )

    suffix_moments = when(
        pmod("_block", lit(2)) == 0, compute_suffix_moments(0)
    ).otherwise(compute_suffix_moments(1))
    partial_moments = {
        "_older": suffix_moments,
        "_newer": _moments(col(value_col), prefix_window),
    }
    # Repartition by key so that all three windows share a single shuffle.
    partials_df = (
        df.repartition(*keys).withColumn("_block", block).withColumns(partial_moments)
    )
    return partials_df.select(
        *df.columns, _merge_moments(col("_older"), col("_newer")).alias("moments")
    )


def _moments(value: Column, window: WindowSpec) -> Column:
    count = F.count(value).over(window)
    return struct(
        count.alias("size"),
        coalesce(avg(value).over(window), lit(0.0)).alias("mean"),
        coalesce(var_pop(value).over(window) * count, lit(0.0)).alias("squares"),
        F.min(value).over(window).alias("lowest"),
        F.max(value).over(window).alias("highest"),
    )


def _merge_moments(a: Column, b: Column) -> Column:
    count = a.size + b.size
    sum_squared_deviations = (
        a.squares + b.squares + (a.mean - b.mean) ** 2 * a.size * b.size / count
    )
    has_variance = least(a.lowest, b.lowest) < greatest(a.highest, b.highest)
    return struct(
        count.alias("size"),
        try_divide(a.mean * a.size + b.mean * b.size, count).alias("mean"),
        when(has_variance, sqrt(sum_squared_deviations / (count - 1))).alias("stddev"),
    )
