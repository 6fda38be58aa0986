"""Spark session setup and helpers for persisting intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

FILES_PER_TASK = 32
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows compress so well that 1 MB of shuffle data takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike Spark's default type, this one supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing three months of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # A task falls back to sorting its remaining rows once it reaches this limit, so allow one extra open file.
    _OPEN_FILES: str(FILES_PER_TASK + 1),
    # Every batch runs the same few hundred plans; these two settings let it reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any `overrides`."""
    builder = SparkSession.builder.appName("linepulse")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="linepulse-")
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Use instead of `checkpoint` in iterative algorithms.

    A checkpoint retains Spark's size estimate, which every join multiplies: over many iterations
    it grows until query planning stalls. Reading from files resets it to the actual size.
    """
    path = scratch_path(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a writer partitioned by `partition_columns` that uses concurrent output writers to avoid a sort.

    By default a task first sorts all its rows, uncompressed, even if they all belong to one partition.
    Spark has no per-write option for this, so it is set on the session unless already configured.
    """
    conf = df.sparkSession.conf
    if partition_columns and conf.get(_OPEN_FILES, None) is None:
        conf.set(_OPEN_FILES, SETTINGS[_OPEN_FILES])
    return df.write.partitionBy(*partition_columns)


def files_per_task(spark: SparkSession) -> int:
    """Return how many partitions a `partitioned_writer` task can write in this session without sorting."""
    return max(int(spark.conf.get(_OPEN_FILES, SETTINGS[_OPEN_FILES])) - 1, 0)


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    return run_concurrently(spark, *(partial(action, item) for item in items))
