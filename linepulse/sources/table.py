"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes old files before the new ones are in place, and its append exposes
files one by one. Instead, each change is written to a new directory and committed by publishing a small
manifest that lists the active directories. A job that fails before committing leaves the table unchanged.

    <table>/data/write=<name>/<date column>=<date>/*.parquet
    <table>/versions/<number>.json
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from datetime import date
from threading import Lock
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linepulse.session import partitioned_writer
from linepulse.sources.files import Folder

PartitionDate = date | None
TableProperties = Mapping[str, Any]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A snapshot of a table as of when it was opened, plus any changes made through this instance.

    Writes use optimistic concurrency: if another writer has committed in the meantime, a write raises
    FileExistsError and leaves that commit intact.

    `marks` are table properties, such as the last merged batch, committed atomically with the rows they
    describe; a write that omits them keeps the existing ones. Rows with a null date, and all rows of an
    unpartitioned table, belong to the None partition. Disable `rebalance` if the input partitions already
    match the desired file layout. `on_change` is called after a commit changes the visible rows.
    If `order` is given, rows are sorted on write: clustering similar rows shrinks files and later shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        on_change: Callable[[Self], object] | None = None,
        order: tuple[str, ...] = (),
    ):
        self.spark = spark
        self._on_change = on_change
        self._order = order
        self._folder = Folder(spark, path)
        self.name = self._folder.path.rsplit("/", 1)[-1]
        self.data_path = f"{self._folder.path}/data"
        self.version = self._latest_version()
        self._current = self._load(self.version)
        self.date_column = self._current.get("date_column", date_column)
        self._replacing = Lock()

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def marks(self) -> TableProperties:
        return self._current["marks"]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        return StructType.fromJson(self._current["schema"])

    def dates(self) -> set[PartitionDate]:
        return {_parse_partition_date(folder) for folder in self.folders()}

    def dates_from(self, start_date: PartitionDate) -> set[date]:
        """Return the partition dates on or after `start_date`, or an empty set if it is None."""
        return {day for day in self.dates() if day and start_date and day >= start_date}

    def dates_changed_since(self, version: int) -> set[PartitionDate]:
        return {
            _parse_partition_date(folder)
            for folder in set(self.folders()) ^ set(self._load(version)["folders"])
        }

    def only_grew_since(self, version: int) -> bool:
        """Return whether all changes since `version` were append-only."""
        return set(self._load(version)["folders"]) <= set(self.folders())

    def folders(self, dates: Collection[PartitionDate] | None = None) -> list[str]:
        """List the active directories for `dates` (all dates by default), relative to `data_path`."""
        return [
            folder
            for folder in self._current["folders"]
            if dates is None or _parse_partition_date(folder) in dates
        ]

    def retired_folders(self) -> list[str]:
        """List the paths of directories not in the current manifest: replaced, expired or uncommitted."""
        active_folders = set(self.folders())
        all_folders = (
            folder
            for write_dir in self._folder.names("data/write=*")
            for folder in self._folders_of(write_dir)
        )
        return [
            f"{self.data_path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def read(self, dates: Collection[PartitionDate] | None = None) -> DataFrame:
        """Read the partitions for `dates` (all by default). The result is a snapshot, unaffected by later commits."""
        if not (paths := self._paths(dates)):
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.data_path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def read_added(
        self, version: int, dates: Collection[PartitionDate] | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows written after `version`."""
        old_folders = set(self._load(version)["folders"])
        delta = copy(self)
        delta._current = self._current | {
            "folders": [
                folder for folder in self.folders() if folder not in old_folders
            ]
        }
        return delta.read(dates)

    def sql(self) -> str:
        """Build a SELECT statement equivalent to `read`, for use in a view definition."""
        dtypes = {field.name: field.dataType.simpleString() for field in self.schema}
        if not self.folders():
            return f"SELECT {', '.join(f'NULL::{dtype} AS {name}' for name, dtype in dtypes.items())} LIMIT 0"
        columns = ", ".join(
            f"{name}::{dtype} AS {name}" for name, dtype in dtypes.items()
        )
        path_glob = f"{self.data_path}/{{{','.join(self.folders())}}}"
        return f"SELECT {columns} FROM parquet.`{path_glob}` WITH ('basePath' = {self.data_path!r})"

    def files(self) -> DataFrame:
        """List the date and `length` of every data file in a date-partitioned table, without opening any."""
        if not self.folders():
            return self.read().selectExpr(self.date_column, "0L AS length")
        listing = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.data_path)
            .load(self._paths())
        )
        return listing.selectExpr(
            f"date({self.date_column}) AS {self.date_column}", "length"
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._publish(schema, [], {})

    def remark(self, marks: TableProperties) -> None:
        """Replace the table properties without changing the data."""
        self._publish(
            self.schema if self.exists else StructType(), self.folders(), marks
        )

    def append(
        self,
        rows: DataFrame,
        marks: TableProperties | None = None,
        rebalance: bool = True,
        cuts: Sequence[date] = (),
    ) -> None:
        """Append `rows` atomically. Ascending `cuts` split them into separate writes; null dates go in the first."""
        rows, cut_filters = self._conformed(rows), [
            f"({self.date_column} >= DATE '{cut}')" for cut in cuts
        ]
        lower_filters = ["true", *cut_filters]
        upper_filters = [
            *(f"{condition} IS NOT TRUE" for condition in cut_filters),
            "true",
        ]
        chunks = (
            [
                rows.filter(lower).filter(upper)
                for lower, upper in zip(lower_filters, upper_filters)
            ]
            if cuts
            else [rows]
        )
        new_folders = [
            folder for chunk in chunks for folder in self._write(chunk, rebalance)
        ]
        self._publish(rows.schema, self.folders() + new_folders, marks)

    def overwrite(self, rows: DataFrame, marks: TableProperties | None = None) -> None:
        """Overwrite the whole table, including its schema and properties."""
        self._publish(rows.schema, self._write(rows), marks or {})

    def replace(
        self,
        dates: Collection[PartitionDate],
        rows: DataFrame,
        marks: TableProperties | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions for `dates` with `rows`, which may also add new partitions.

        Threads may replace disjoint partitions concurrently.
        """
        rows = self._conformed(rows)
        new_folders = self._write(rows, rebalance)
        with self._replacing:
            retained_dates = self.dates() - set(dates)
            if conflicting_dates := retained_dates & {
                _parse_partition_date(folder) for folder in new_folders
            }:
                raise ValueError(
                    f"{self.name}: rows dated {conflicting_dates} lie outside the dates being replaced"
                )
            self._publish(
                rows.schema, self.folders(retained_dates) + new_folders, marks
            )

    def rewrite(
        self,
        partition_date: PartitionDate,
        rows: DataFrame,
        dropping: Collection[PartitionDate] = (),
    ) -> None:
        """Overwrite one partition with `rows`, which must all belong to it, and drop the partitions in `dropping`.

        Writing directly to the partition directory avoids a shuffle or sort under any session config.
        Threads may rewrite different partitions concurrently.
        """
        rows = self._conformed(rows).drop(self.date_column)
        new_folders = []
        if not rows.isEmpty():
            new_folders = [
                f"{self._new_write()}/{self.date_column}={partition_date or _NULL_PARTITION}"
            ]
            rows.write.parquet(f"{self.data_path}/{new_folders[0]}")
        with self._replacing:
            self._publish(
                self.schema,
                self.folders(self.dates() - {partition_date, *dropping}) + new_folders,
                None,
            )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr(*self.schema.names).to(self.schema) if self.exists else rows
        )

    def _paths(self, dates: Collection[PartitionDate] | None = None) -> list[str]:
        return [f"{self.data_path}/{folder}" for folder in self.folders(dates)]

    def _new_write(self) -> str:
        return f"write={self.version + 1}_{uuid.uuid4().hex[:12]}"

    def _write(self, rows: DataFrame, rebalance: bool = True) -> list[str]:
        write_dir = self._new_write()
        partition_columns = [self.date_column] if self.date_column else []
        if partition_columns and rebalance:
            # Coalesce small date partitions into one file each and split large ones across tasks.
            rows = rows.hint("rebalance", *partition_columns)
        if self._order:
            rows = rows.sortWithinPartitions(*partition_columns, *self._order)
        partitioned_writer(rows, *partition_columns).parquet(
            f"{self.data_path}/{write_dir}"
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.date_column:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(f"data/{write_dir}/{self.date_column}=*")
        ]

    def _publish(
        self, schema: StructType, folders: list[str], marks: TableProperties | None
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "date_column": self.date_column,
            "folders": folders,
            "marks": dict(self.marks if marks is None else marks),
        }
        if manifest != self._current:
            self._folder.publish_text(
                _version_file(self.version + 1), json.dumps(manifest)
            )
            rows_changed = not self.exists or folders != self.folders()
            self.version, self._current = self.version + 1, manifest
            if rows_changed and self._on_change:
                self._on_change(self)

    def _load(self, version: int) -> dict:
        if version == 0:
            return {"folders": [], "marks": {}}
        return json.loads(self._folder.read_text(_version_file(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"


def _parse_partition_date(folder: str) -> PartitionDate:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)
