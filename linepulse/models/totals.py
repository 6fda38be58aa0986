"""Mergeable aggregates: the totals of two batches can be combined into the totals of their union."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Totals:
    """Measures per key, each with a function that supports partial aggregation, such as sum or max.

    A single row is itself a valid partial aggregate, so the same `combine` serves a full build, a merge of
    new rows into stored totals, and a rollup to a coarser grain.
    """

    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, Callable[[str], Column]]
    date_column: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.measures)

    def aggregates(self) -> list[Column]:
        return [agg_func(name).alias(name) for name, agg_func in self.measures.items()]

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.aggregates())
