"""Streaming ingestion of a feed, from landed files through to its marts."""

from pyspark.sql import DataFrame

from linepulse.feeds.feed import Feed
from linepulse.plans.feed_run import update_models
from linepulse.plans.history import load_polls
from linepulse.plans.incremental import AdmissionRule, require_history_coverage
from linepulse.sources.warehouse import Warehouse
from linepulse.streaming.batches import StreamJob


def feed_stream(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> StreamJob:
    """Build a job that loads responses with the batch job's logic, triggered at the feed's polling interval.

    Live marts are not reviewed before they are read, so invalid polls are kept in raw history only.
    The ledger prevents a poll from being loaded twice, even if it reappears in a different batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for mart in feed.marts:
            require_history_coverage(warehouse, mart)
        load_polls(warehouse, feed, batch_df)
        update_models(warehouse, feed, AdmissionRule.VALID_POLLS)

    return StreamJob(
        warehouse, f"{feed.name}_feed", responses, process_batch, feed.every_minutes
    )
