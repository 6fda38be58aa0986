"""Replay exported tables in their original arrival order to run incremental jobs on historical data.

Rows are only split into consecutive batches; none are modified, dropped or duplicated.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from linepulse import schemas
from linepulse.operators.frames import figures
from linepulse.session import map_concurrently, scratch_path
from linepulse.sources import landing
from linepulse.sources.exports import SCHEMAS, read_export, read_responses, stream_rows
from linepulse.sources.files import Folder

NUM_BATCHES = 3


def split_into_batches(
    rows: DataFrame, num_batches: int = NUM_BATCHES, order: str = "id"
) -> list[DataFrame]:
    """Split `rows` into roughly equal batches by ascending ranges of the `order` column."""
    bounds = _batch_boundaries(rows, order, num_batches)
    lower_filters = ["true", *(f"{order} > {bound}" for bound in bounds)]
    upper_filters = [*(f"{order} <= {bound}" for bound in bounds), "true"]
    return [
        rows.filter(lower).filter(upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def land_exports(spark: SparkSession, data_dir: str, feeds: Iterable[str]) -> str:
    """Write the exported responses of `feeds` to a new landing zone and return its path."""
    landing_dir = scratch_path(spark, "landing")
    map_concurrently(
        spark,
        lambda feed: landing.land(
            read_responses(spark, data_dir, feed), f"{landing_dir}/{feed}"
        ),
        feeds,
    )
    return landing_dir


class ReplaySource:
    """A file source that replays an exported table into `stream`, one batch at a time.

    Responses arrive as landed JSON files without splitting polls; raw rows arrive as Parquet files in id order.
    If `columns` is given, only those columns are copied and the rest are null in the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        columns: Sequence[str] = ("*",),
    ):
        self._folder = Folder(spark, scratch_path(spark, "replay"))
        self._folder.create("inbox")
        rows = read_export(spark, data_dir, table)
        input_dir = f"{self._folder.path}/inbox"
        if SCHEMAS[table] == schemas.RESPONSE:
            self._hold_back(
                rows, "poll_id", columns, format="json", **landing.WRITE_OPTIONS
            )
            self.stream = landing.stream_landed(spark, input_dir)
        else:
            self._hold_back(rows, "id", columns, format="parquet")
            self.stream = stream_rows(spark, input_dir, table)

    def deliver(self, batch_id: int) -> None:
        if self._folder.exists(staging_dir := f"waiting/delivery={batch_id}"):
            self._folder.publish(staging_dir, f"inbox/{batch_id}")

    def _hold_back(
        self, rows: DataFrame, order: str, columns: Sequence[str], **options: str
    ) -> None:
        """Stage each batch with a separate write, which avoids sorting by batch under any session config."""
        batches = split_into_batches(rows, order=order)

        def write_batch(batch_id: int) -> None:
            batch_df = batches[batch_id].select(*columns)
            # Always write the first batch, so the stream creates its tables even for empty input.
            if batch_id == 0 or not batch_df.isEmpty():
                batch_df.write.save(
                    f"{self._folder.path}/waiting/delivery={batch_id}", **options
                )

        map_concurrently(rows.sparkSession, write_batch, range(len(batches)))


def _batch_boundaries(rows: DataFrame, order: str, num_batches: int) -> list[int]:
    """Return the inclusive upper bound of `order` for every batch except the last."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return figures(rows, cuts=percentile_approx(order, quantiles, 100)).cuts or []
