"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct, unix_micros

from linepulse.functions.clock import from_micros


def create_literal_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Using Arrow avoids starting Python workers on executors."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a `label_column` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def alias_expressions(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key in the mapping."""
    return [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in expressions.items()
    ]


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_by` per key; columns named in `aggregates` are aggregated instead."""
    value_columns = [
        column for column in df.columns if column not in (*keys, *aggregates)
    ]
    top_row = max_by(struct(*value_columns), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(*alias_expressions({"best": top_row, **aggregates}))
        .select(*keys, "best.*", *aggregates)
    )


def with_matching_row(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Left-join `other_df` as the struct `output_column`. The join is null-safe, and `keys` must be unique."""
    lookup_df = other_df.select(
        struct(*keys).alias("_key"), struct("*").alias(output_column)
    )
    return (
        df.withColumn("_key", struct(*keys))
        .join(lookup_df, "_key", "left")
        .drop("_key")
    )


def figures(df: DataFrame, **aggregates: Column | str) -> Row:
    """Compute global aggregates over `df` in one job and return them as a Row."""
    return df.agg(*alias_expressions(aggregates)).collect()[0]


def collect_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    """Collect a timestamp aggregate over `df` as a UTC datetime."""
    return from_micros(figures(df, micros=unix_micros(aggregate)).micros)


def distinct_dates(df: DataFrame, date_column: Column | str) -> set[date | None]:
    """Return the distinct dates in `df`. Dates have low cardinality, so they are safe to collect."""
    return {row[0] for row in df.select(date_column).distinct().collect()}
