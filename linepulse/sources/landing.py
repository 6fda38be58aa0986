"""The landing zone: one directory of JSON Lines files per feed, with one response per line.

Collectors publish each poll atomically by moving in a completed file or directory. Response bodies
are stored as text, so a malformed body never fails the read. A malformed line does, because there
is no way to tell which poll it would leave incomplete.

Polls should be moved into a subdirectory named after the landing date, such as `2025-04-05`. Runs can then
skip closed subdirectories and process a backlog a few subdirectories at a time.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error, regexp_extract

from linepulse import schemas
from linepulse.sources.files import RECURSIVE_READ_OPTIONS, Folder, literally
from linepulse.sources.table import PartitionDate, Table

BYTES_PER_LOAD = 64 * 2**30
# Gzip files are not splittable, so cap their size regardless of how large the archive is.
RESPONSES_PER_FILE = 10_000
# A subdirectory is closed (no longer scanned) once files are ingested from one that is newer by more than this.
# It is rescanned if its modification time changes, which object stores do not report.
LATE_ARRIVAL_WINDOW = timedelta(days=2)

# Spark's default format would truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_READ_OPTIONS = {**RECURSIVE_READ_OPTIONS, "mode": "FAILFAST", "timeZone": "UTC"}
_DATE_FOLDER_PATTERN = r"\d{4}-\d\d-\d\d"


@dataclass(frozen=True)
class LandingFolder:
    """A feed's landing directory. The `taken` table tracks ingested files, partitioned by landing date."""

    path: str
    taken: Table

    def new_responses(
        self, bytes_per_load: int = BYTES_PER_LOAD
    ) -> Iterator[DataFrame]:
        """Yield responses from files not yet ingested, batched by whole subdirectories so that no poll is split.

        A batch's files are marked as ingested when the caller requests the next batch.
        """
        folder = Folder(self.taken.spark, self.path)
        if not folder.exists():
            raise FileNotFoundError(f"there is no landing folder at {self.path}")
        mtimes = folder.change_times("[^_.]*")
        new_files = self._new_files(folder, self._open_entries(mtimes))
        # Safe to collect: Spark already holds the file listing on the driver.
        for files in _batch_files(
            new_files.toArrow().sort_by("landed_date"), bytes_per_load
        ):
            yield read_landed(
                self.taken.spark, list(map(literally, files["path"].to_pylist()))
            )
            dates = set(files["landed_date"].to_pylist())
            files_df = self.taken.spark.createDataFrame(files)
            self.taken.replace(
                dates,
                (
                    files_df.union(self.taken.read(dates))
                    if self.taken.exists
                    else files_df
                ),
            )
        if self.taken.exists:
            self.taken.remark({"last_change": max(mtimes.values(), default=0)})

    def _open_entries(self, mtimes: dict[str, int]) -> dict[str, PartitionDate]:
        """Return the files and subdirectories that may contain new data, mapped to their landing dates."""
        latest_date = min(
            max(self.taken.dates() - {None}, default=date.min), datetime.now(UTC).date()
        )
        modified = {
            name
            for name, mtime in mtimes.items()
            if mtime > self.taken.marks.get("last_change", 0)
        }
        dates = {name: _landing_date(name) for name in mtimes}
        return {
            name: day
            for name, day in dates.items()
            if name in modified or not day or latest_date - day <= LATE_ARRIVAL_WINDOW
        }

    def _new_files(
        self, folder: Folder, entry_dates: dict[str, PartitionDate]
    ) -> DataFrame:
        # The binaryFile format lists files without opening them.
        reader = self.taken.spark.read.format("binaryFile").options(
            **RECURSIVE_READ_OPTIONS
        )
        listing = reader.load(
            [literally(f"{folder.path}/{name}") for name in entry_dates]
        )
        date_dir = regexp_extract(
            "path", rf"\A{re.escape(folder.qualified())}/({_DATE_FOLDER_PATTERN})/", 1
        )
        files = listing.select(
            "path",
            "length",
            "modificationTime",
            date_dir.try_cast("date").alias("landed_date"),
        )
        return (
            files.subtract(self.taken.read(set(entry_dates.values())))
            if self.taken.exists
            else files
        )


def read_landed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all landed responses recursively from `paths`."""
    return _require_ids(
        spark.read.schema(schemas.RESPONSE).options(**_READ_OPTIONS).json(paths)
    )


def stream_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream responses recursively from `landing_dir`. Each micro-batch reads all new files, so no poll is split."""
    return _require_ids(
        spark.readStream.schema(schemas.RESPONSE)
        .options(**_READ_OPTIONS)
        .json(landing_dir)
    )


def land(responses: DataFrame, landing_dir: str) -> None:
    """Write archived responses as gzipped JSON to a landing directory that has no active readers yet."""
    writer = responses.write.mode("append").options(
        **WRITE_OPTIONS, maxRecordsPerFile=RESPONSES_PER_FILE
    )
    writer.json(landing_dir, compression="gzip")


def _require_ids(responses: DataFrame) -> DataFrame:
    required = ("response_id", "poll_id", "polled_at")
    return responses.withColumns(
        {
            key: coalesce(key, raise_error(f"a landed line lacks {key}"))
            for key in required
        }
    )


def _batch_files(files: pa.Table, bytes_per_load: int) -> Iterator[pa.Table]:
    """Split date-sorted files into batches, ending each at the first date boundary after reaching `bytes_per_load`."""
    dates = files["landed_date"].to_pylist()
    start = 0
    batch_bytes = 0
    for end, file_bytes in enumerate(files["length"].to_pylist(), 1):
        batch_bytes += file_bytes
        if end == len(dates) or (
            batch_bytes >= bytes_per_load and dates[end] != dates[end - 1]
        ):
            yield files[start:end]
            start, batch_bytes = end, 0


def _landing_date(name: str) -> PartitionDate:
    return (
        date.fromisoformat(name) if re.fullmatch(_DATE_FOLDER_PATTERN, name) else None
    )
