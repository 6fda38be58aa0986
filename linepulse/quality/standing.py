"""Incremental evaluation of declared checks over a feed's full stored history.

Violations are stored per date, so a failure is reported for as long as its rows exist. Each date's id range
is also stored, since two dates can share an id only if their ranges overlap. Appended rows with ids above
all previous ids are checked on their own; after any other change, the affected partitions are rechecked in full.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

from linepulse.feeds.feed import Feed
from linepulse.functions.clock import is_in_dates
from linepulse.operators.frames import alias_expressions, union_all
from linepulse.operators.joins import lookup_join
from linepulse.quality.checks import (
    CHECK_KEY,
    Check,
    find_violations,
    any_violation_sql,
    find_duplicate_values,
    summarise_violations,
)
from linepulse.sources.table import PartitionDate
from linepulse.sources.warehouse import Warehouse

_VIOLATION_KEY = ("ingested_date", *CHECK_KEY, "by_value", "bad_value")

# Maps each partition date to [row count, min id, max id].
Extents = dict[str, list[int]]


class IncrementalChecks:
    """Incremental checks for one feed's staging model. Call `update` before reading the report."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self._feed, self._model = feed, f"stg_{feed.name}"
        self._unique = [check for check in feed.staging_checks if not check.offends]
        self._conditional = [check for check in feed.staging_checks if check.offends]
        self.raw = warehouse.raw(feed.name)
        self._offences = warehouse.state(f"{feed.name}_offences")

    def update(self) -> None:
        checked_version = self._offences.marks.get("history_version", 0)
        if checked_version == self.raw.version:
            return
        changed_dates = self.raw.dates_changed_since(checked_version)
        since_version = (
            checked_version if self.raw.only_grew_since(checked_version) else 0
        )
        profile = self._survey(self.raw.read_added(since_version, changed_dates))
        if since_version and not self._stand_apart(profile):
            since_version, profile = 0, self._survey(self.raw.read(changed_dates))
        retained_dates = (
            self.raw.dates() if since_version else self.raw.dates() - changed_dates
        )
        extents = self._extents(retained_dates, profile)
        violation_dfs = [
            self._repeats(
                check,
                self._staged(
                    since_version,
                    self._may_repeat(check, profile, extents, bool(since_version)),
                ),
            )
            for check in self._unique
        ]
        if self._conditional:
            staged_df = self._staged(
                since_version, {day for day, stats in profile.items() if stats.offend}
            )
            violation_dfs.append(
                find_violations(
                    self._model, staged_df, self._conditional, "ingested_date"
                )
            )
        violations = (
            union_all(violation_dfs)
            .groupBy(*_VIOLATION_KEY)
            .agg(count("*").alias("n_records"))
        )
        if self._offences.exists:
            combined = violations.union(
                self._offences.read().filter(
                    is_in_dates(col("ingested_date"), retained_dates)
                )
            )
            violations = (
                combined.groupBy(*_VIOLATION_KEY).agg(
                    F.sum("n_records").alias("n_records")
                )
                if since_version
                else combined.distinct()
            )
        self._offences.overwrite(
            violations, {"history_version": self.raw.version, "extents": extents}
        )

    def report(self) -> DataFrame:
        """Return the same report as running `check_report` over the full staged history."""
        value_counts = (
            self._offences.read()
            .groupBy(*_VIOLATION_KEY[1:])
            .agg(F.sum("n_records").alias("n_records"))
        )
        # An id remains in the state table after its duplicate in another partition is removed.
        active_violations = value_counts.filter(
            "check_name <> 'unique' OR n_records > 1"
        )
        return summarise_violations(
            active_violations, {self._model: self._feed.staging_checks}
        )

    def history_rows(self) -> int:
        return sum(
            row_count for row_count, *_ in self._offences.marks["extents"].values()
        )

    def _survey(self, raw_df: DataFrame) -> dict[PartitionDate, Row]:
        """Profile each date in one scan: row count, id range, and flags for violations and possible duplicate ids."""
        staging = self._feed.staging
        violation_sql = any_violation_sql(self._conditional) or "false"
        flagged_df = raw_df.withColumn("is_staged", expr(staging.keep))
        projected_df = replace(staging, keep="true")(
            flagged_df, "id", "ingested_date", "is_staged"
        )
        # Ids are mostly consecutive, so 64-id bitmaps are far fewer than rows. More ids than set bits means a duplicate.
        blocks = projected_df.groupBy(
            "ingested_date", shiftright("id", 6).alias("block")
        ).agg(
            *alias_expressions(
                {
                    "size": "count(*)",
                    "ids": "count(id)",
                    "lowest": "min(id)",
                    "highest": "max(id)",
                }
            ),
            expr("bit_or(shiftleft(1L, int(id & 63))) AS places"),
            expr(f"bool_or(is_staged AND ({violation_sql})) AS offend"),
        )
        block_window = "OVER (PARTITION BY block)"
        flagged_blocks = blocks.selectExpr(
            "*",
            f"sum(ids) {block_window} > bit_count(bit_or(places) {block_window}) AS repeat",
        )
        daily_stats = flagged_blocks.groupBy("ingested_date").agg(
            *alias_expressions(
                {
                    "size": "sum(size)",
                    "lowest": "coalesce(min(lowest), 0)",
                    "highest": "coalesce(max(highest), 0)",
                }
            ),
            *alias_expressions(
                {"offend": "bool_or(offend)", "repeat": "bool_or(repeat)"}
            ),
        )
        return {row.ingested_date: row for row in daily_stats.collect()}

    def _stand_apart(self, profile: dict[PartitionDate, Row]) -> bool:
        """Return True if the appended rows cannot share a unique key with previously checked rows."""
        stored_extents = self._offences.marks["extents"].values()
        ids_increase = all(
            stats.lowest > max_id
            for stats in profile.values()
            for *_, max_id in stored_extents
        )
        return ids_increase and all(check.column == "id" for check in self._unique)

    def _extents(
        self, retained_dates: set[PartitionDate], profile: dict[PartitionDate, Row]
    ) -> Extents:
        """Merge the stored row counts and id ranges of `retained_dates` with those in `profile`."""
        stored_extents = self._offences.marks.get("extents", {})
        extents = {
            str(day): stored_extents[str(day)]
            for day in retained_dates
            if str(day) in stored_extents
        }
        for day, stats in profile.items():
            row_count, min_id, max_id = extents.get(
                str(day), (0, stats.lowest, stats.highest)
            )
            extents[str(day)] = [
                row_count + stats.size,
                min(min_id, stats.lowest),
                max(max_id, stats.highest),
            ]
        return extents

    def _may_repeat(
        self,
        check: Check,
        profile: dict[PartitionDate, Row],
        extents: Extents,
        is_disjoint: bool,
    ) -> set[PartitionDate]:
        """Return the dates to scan for duplicates within the profiled rows and, unless `is_disjoint`, against the rest."""
        if check.column != "id":
            return self.raw.dates() if profile else set()

        def id_ranges_overlap(day: PartitionDate, other_day: PartitionDate) -> bool:
            (_, min_id, max_id), (_, other_min_id, other_max_id) = (
                extents[str(day)],
                extents[str(other_day)],
            )
            return min_id <= other_max_id and other_min_id <= max_id

        other_dates = set() if is_disjoint else self.raw.dates() - profile.keys()
        overlaps = [
            (day, other_day)
            for day in profile
            for other_day in other_dates
            if id_ranges_overlap(day, other_day)
        ]
        return {day for day, stats in profile.items() if stats.repeat}.union(*overlaps)

    def _repeats(self, check: Check, staged_df: DataFrame) -> DataFrame:
        """Return the rows with a duplicate value in the checked column."""
        values = staged_df.selectExpr(
            "ingested_date", "_loaded_at", f"string({check.column}) AS bad_value"
        )
        duplicates = find_duplicate_values(self._model, staged_df, check)
        return lookup_join(
            values, duplicates, ["bad_value"], spread_by="_loaded_at"
        ).filter("n_records > 1")

    def _staged(
        self, since_version: int, dates: Collection[PartitionDate]
    ) -> DataFrame:
        return self._feed.staging(
            self.raw.read_added(since_version, dates), "ingested_date"
        )
