"""Queries that run the streaming jobs on a replay of the archived feed and XML lines.

The archive is split into several deliveries. After each one, the job resumes from its checkpoint,
processes the new data and stops, so every query exercises multiple micro-batches and restarts.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tableprep.badges import BADGES, live
from tableprep.plans.report import Report
from tableprep.sources.landing import deliveries, split_into_deliveries, land_lines
from tableprep.sources.scratch import new_scratch_path
from tableprep.sources.tables import read_table
from tableprep.streaming import feed as jobs
from tableprep.streaming.corrections import Corrections
from tableprep.streaming.ingest import LineIngest
from tableprep.streaming.runtime import Schedule
from tableprep.streaming.silences import Silences

Job = TypeVar("Job", Corrections, Silences)

_NUM_DELIVERIES = 3
# Messages per state partition: each partition has a fixed per-batch cost and should stay bounded.
_FEWEST_MESSAGES = 20_000
_MOST_MESSAGES = 2_000_000


def stream_publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each message to a year-partitioned store exactly once and return the stored rows."""
    destination = new_scratch_path(spark, "store")
    feed = _replay(
        spark, data_dir, lambda f, config: jobs.append_messages(f, destination, config)
    )
    stored = jobs.get_append_store(feed, destination).read_or_empty()
    return stored.select(jobs.MESSAGE_ID, *BADGES.clean_columns)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's messages and return the current version of every award."""
    path = new_scratch_path(spark, "store")
    keyless_path = new_scratch_path(spark, "keyless")
    _replay(
        spark,
        data_dir,
        lambda f, config: jobs.maintain_current_table(f, path, keyless_path, config),
    )
    table = jobs.current_table(spark, path, BADGES)
    table.settle()
    return table.read().select(*BADGES.clean_columns, jobs.MESSAGE_ID, "messages")


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count violations per rule and arrival date, and return the report."""
    report_path = new_scratch_path(spark, "checks")
    _replay(
        spark,
        data_dir,
        lambda f, config: jobs.maintain_daily_checks(f, report_path, config),
    )
    return jobs.daily_checks_table(spark, report_path).read_or_empty().drop("year")


def stream_daily_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count awards per event date and class, and return the counts."""
    report_path = new_scratch_path(spark, "days")
    _replay(
        spark,
        data_dir,
        lambda f, config: live.maintain_daily_awards(f, report_path, config),
    )
    return (
        live.get_daily_awards_table(spark, report_path)
        .read_or_empty()
        .drop(BADGES.year)
    )


def stream_award_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which a user earns three or more badges in quick succession."""
    tracker = live.BurstTracker(spark, new_scratch_path(spark, "bursts"))
    _replay(spark, data_dir, tracker.maintain)
    return tracker.read()


def stream_pair_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each correction to the message it corrects and report those that arrived too late."""
    tracker, config = _replay_in_order(spark, data_dir, Corrections)
    Report(account=tracker.account(config)).save()
    return tracker.outcomes()


def stream_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm when a badge has no messages for over a week, and close it on the next one."""
    monitor, _ = _replay_in_order(spark, data_dir, Silences)
    return monitor.alarms()


def stream_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest line-delimited XML files as they arrive and reconcile line counts per file."""
    lines = read_table(spark, data_dir, "badge_xml_lines")
    landing_dir = new_scratch_path(spark, "inbox")
    config = Schedule(new_scratch_path(spark, "progress"))
    ingest = LineIngest(
        spark,
        new_scratch_path(spark, "store"),
        new_scratch_path(spark, "quarantine"),
        BADGES,
    )
    for delivery in deliveries(lines, _NUM_DELIVERIES):
        ingest.start(land_lines(delivery, landing_dir), config).awaitTermination()
    return ingest.account().withColumnsRenamed({"file": "file_name", "labels": "names"})


def _replay(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[jobs.Feed, Schedule], StreamingQuery],
) -> jobs.Feed:
    archive, feed, config = _prepare_replay(spark, data_dir)
    for delivery in deliveries(archive, _NUM_DELIVERIES):
        delivery.write.mode("append").parquet(feed.path)
        start(feed, config).awaitTermination()
    return feed


def _replay_in_order(
    spark: SparkSession, data_dir: str, kind: type[Job]
) -> tuple[Job, Schedule]:
    """Replay the feed in arrival order, one batch per delivery because its files are unordered."""
    archive, feed, config = _prepare_replay(spark, data_dir)
    job = kind(feed, new_scratch_path(spark, "log"))
    config = replace(config, max_batch_bytes=2**62)
    for delivery in split_into_deliveries(archive, _NUM_DELIVERIES, jobs.RECEIVED_AT):
        delivery.write.mode("append").parquet(feed.path)
        job.start(config).awaitTermination()
    return job, config


def _prepare_replay(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, jobs.Feed, Schedule]:
    """Return the archive, an empty target feed and a stream config sized for the archive."""
    archive = read_table(spark, data_dir, "badge_feed")
    num_messages = archive.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, num_messages // _FEWEST_MESSAGES),
        num_messages // _MOST_MESSAGES,
        1,
    )
    feed = jobs.Feed(spark, new_scratch_path(spark, "inbox"), BADGES)
    return (
        archive,
        feed,
        Schedule(new_scratch_path(spark, "progress"), state_partitions=num_partitions),
    )
