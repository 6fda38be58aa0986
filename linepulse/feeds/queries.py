"""Queries that parse and flatten a folder of exported responses."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.feeds import responses
from linepulse.feeds.feed import Feed
from linepulse.feeds.line_arrivals import counters_per_line
from linepulse.feeds.polls import entries_of, ingest, summarise_polls
from linepulse.feeds.registry import (
    CORE_FEEDS,
    LINE_ARRIVALS,
    LINE_STATUS,
    STATION_DISRUPTIONS,
)
from linepulse.operators.frames import union_with_label
from linepulse.sources.exports import read_lookup_tables, read_responses
from linepulse.sources.landing import read_landed
from linepulse.sources.replay import land_exports


def read_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed response's outcome, with document counts for the response and its poll."""
    landing_dir = land_exports(spark, data_dir, [feed.name for feed in CORE_FEEDS])

    def parse_feed(feed: Feed) -> DataFrame:
        raw_responses = read_landed(spark, f"{landing_dir}/{feed.name}")
        return responses.parse_responses(
            raw_responses, "struct<>", feed.not_found_is_empty
        )

    return responses.response_outcomes(
        {feed.name: parse_feed(feed) for feed in CORE_FEEDS}
    )


def ingest_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw status rows from accepted polls, one per line and status."""
    return _ingest(spark, data_dir, LINE_STATUS)


def ingest_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw predictions from accepted polls, excluding departed vehicles."""
    return _ingest(spark, data_dir, LINE_ARRIVALS)


def ingest_station_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw notices from accepted polls, one per affected stop, with station names from the lookup table."""
    return _ingest(spark, data_dir, STATION_DISRUPTIONS)


def rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that would be rejected and why, as a dry run before loading a batch of responses."""

    def find_rejected_polls(feed: Feed) -> DataFrame:
        raw_responses = read_responses(spark, data_dir, feed.name)
        polls = summarise_polls(
            feed,
            entries_of(
                feed.using(read_lookup_tables(spark, data_dir, feed.lists)),
                raw_responses,
            ),
        )
        return polls.filter("rejected_for IS NOT NULL").select(
            "poll_id", "polled_at", "rejected_for"
        )

    return union_with_label(
        {feed.name: find_rejected_polls(feed) for feed in CORE_FEEDS}, "feed"
    )


def arrivals_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored predictions per poll and line, and those filtered out of each poll as departed."""
    return counters_per_line(
        entries_of(LINE_ARRIVALS, read_responses(spark, data_dir, LINE_ARRIVALS.name))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each payload key is populated, null or missing, to detect schema drift."""
    parsed_by_feed = {
        feed.name: responses.parse_responses(read_responses(spark, data_dir, feed.name))
        for feed in CORE_FEEDS
    }
    return responses.field_profile(parsed_by_feed)


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return ingest(
        feed.using(read_lookup_tables(spark, data_dir, feed.lists)),
        read_responses(spark, data_dir, feed.name),
    )
