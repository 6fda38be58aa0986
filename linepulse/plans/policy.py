"""Per-mart build policy, stored alongside the mart and applied by every job that writes it."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from linepulse.functions.scores import out_of_range_sql
from linepulse.models.marts import Mart
from linepulse.quality.audits import deduplicate_sparse
from linepulse.sources.table import Table
from linepulse.sources.warehouse import Warehouse


def without_faulty_readings(raw_status: DataFrame) -> DataFrame:
    """Apply stricter cleaning: drop out-of-range severities and deduplicate replayed rows."""
    return deduplicate_sparse(
        raw_status.filter(f"NOT {out_of_range_sql()}").drop("poll_id", "poll_valid")
    )


# Cleaning rules by name. Date partitions are recomputed independently, so a rule must not depend on other dates.
CORRECTIONS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "without_faulty_readings": without_faulty_readings
}


@dataclass(frozen=True)
class MartPolicy:
    """Overrides to a mart's default build behaviour.

    Attributes:
        correction: the name of the cleaning rule applied to raw rows before they are aggregated into the mart.
        gated: whether a date partition keeps its existing rows when any of its readings fails a quality check.
    """

    correction: str | None = None
    gated: bool = False

    def __post_init__(self) -> None:
        if self.correction not in (None, *CORRECTIONS):
            raise ValueError(
                f"{self.correction!r} is no correction; choose from {sorted(CORRECTIONS)}"
            )

    @classmethod
    def of(cls, warehouse: Warehouse, mart: Mart) -> Self:
        return cls(**_table(warehouse, mart).marks)

    def corrected(self, raw_df: DataFrame) -> DataFrame:
        return CORRECTIONS[self.correction](raw_df) if self.correction else raw_df


def update_policy(
    warehouse: Warehouse, mart: Mart, **changes: str | bool | None
) -> None:
    """Persist the policy changes. They take effect the next time a job writes the mart."""
    _table(warehouse, mart).remark(
        asdict(replace(MartPolicy.of(warehouse, mart), **changes))
    )


def _table(warehouse: Warehouse, mart: Mart) -> Table:
    return warehouse.state(f"{mart.name}_policy")
