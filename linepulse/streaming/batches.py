"""Write a stream to the warehouse in micro-batches.

Polls can arrive days late and must not be dropped, so there is no watermark. Without one, Spark's
state store would grow unbounded, so state is kept in date-partitioned warehouse tables instead and
each batch reads only the partitions it affects.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linepulse.plans.incremental import get_bookmark
from linepulse.sources.table import TableProperties, Table
from linepulse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its `foreachBatch` handler. A job that maintains a single mart shares its name.

    Checkpoints are stored under the warehouse root, alongside the tables that bookmark the job's batch IDs.
    An interrupted batch is replayed with the same rows and batch ID.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    every_minutes: int = 15

    def start(self) -> StreamingQuery:
        """Process new data at every trigger interval until stopped. Batches never overlap."""
        return self._start(processingTime=f"{self.every_minutes} minutes")

    def drain(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.rows.writeStream.foreachBatch(self.on_batch).trigger(**trigger)
        return writer.start(
            checkpointLocation=self.warehouse.path("streams", self.name)
        )


def bookmark_if_new_batch(table: Table, batch_id: int) -> TableProperties | None:
    """Return the bookmark to commit with `batch_id`, or None if that batch has already been merged."""
    last_batch_id = get_bookmark(table, "batch")
    # Spark replays only the last batch, so a lower ID means the stream was reset and carries different rows.
    if last_batch_id is not None and batch_id < last_batch_id:
        raise ValueError(
            f"{table.name} holds batch {last_batch_id}, but its stream has started over at {batch_id}"
        )
    return None if batch_id == last_batch_id else {"batch": batch_id}
