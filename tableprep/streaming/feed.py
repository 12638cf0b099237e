"""Streaming jobs on a feed of raw records with at-least-once delivery.

Messages are deduplicated no matter how late a duplicate arrives. That rules out a watermark, so
every message id stays in the state store: an eight-byte key each, on disk. Jobs that can rely
on arrival order use :func:`with_watermark` instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from pyspark.sql.streaming import StreamingQuery

from tableprep.functions.columns import col, cols
from tableprep.functions.times import truncate_to_day, to_micros
from tableprep.operators.checks import count_violations
from tableprep.operators.cleaning import clean
from tableprep.operators.keys import keep_latest
from tableprep.plans.maintenance import Combine, feed_store, merge_within_partitions
from tableprep.plans.publish import yearly_store
from tableprep.plans.revising import Backlog, MergeOnReadTable
from tableprep.sources.buckets import Buckets
from tableprep.sources.parquet import Dataset
from tableprep.spec import TableSpec
from tableprep.streaming.runtime import MicroBatch, Schedule

MESSAGE_ID = "message_id"
RECEIVED_AT = "received_at"
ARRIVAL = "arrival"


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files of messages.

    A message is a typed raw record plus ``received_at``, the time it was first received, and a
    ``message_id``, which orders the versions of a record and is shared only by duplicates.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    @property
    def schema(self) -> StructType:
        envelope = (
            StructType().add(MESSAGE_ID, "long").add(RECEIVED_AT, "timestamp_ntz")
        )
        return StructType([*envelope, *self.spec.raw_schema])

    def deliveries(self, config: Schedule) -> DataFrame:
        """Return the message stream, which may still contain duplicates."""
        raw_stream = config.reader(self.spark).schema(self.schema).parquet(self.path)
        return deduplicate_locally(raw_stream, MESSAGE_ID)

    def messages(self, config: Schedule) -> DataFrame:
        """Return the message stream, deduplicated by message id."""
        return self.deliveries(config).dropDuplicates([MESSAGE_ID])


def with_watermark(deliveries: DataFrame, delay: timedelta) -> DataFrame:
    """Add a watermarked ``arrival`` column. Only rows over ``delay`` behind the latest are late.

    Watermarks use epoch milliseconds, so earlier timestamps are clamped to just after the epoch.
    """
    arrival = F.timestamp_micros(F.greatest(to_micros(F.col(RECEIVED_AT)), F.lit(1000)))
    delay_ms = delay // timedelta(milliseconds=1) + 1
    return deliveries.withColumn(ARRIVAL, arrival).withWatermark(
        ARRIVAL, f"{delay_ms} milliseconds"
    )


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key. This step
    prevents skew on that task when a producer keeps resending one message.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), keys))

    return df.mapInArrow(deduplicate_batches, df.schema)


def get_append_store(feed: Feed, path: str) -> Dataset:
    return feed_store(feed.spark, path, feed.spec, MESSAGE_ID)


def append_messages(feed: Feed, destination: str, config: Schedule) -> StreamingQuery:
    """Clean every message and append it to :func:`get_append_store`.

    Each batch adds a few well-sized files per year partition, and the store can be compacted
    whenever the stream is not running. Only the first batch after a start can be a replay, so only
    that batch is anti-joined against the store to skip messages that were already written.
    """
    table, is_first_batch = get_append_store(feed, destination), True

    def write_batch(batch: MicroBatch) -> None:
        nonlocal is_first_batch
        df = batch.rows
        if is_first_batch:
            table.recover()
            min_id, max_id = df.agg(F.min(MESSAGE_ID), F.max(MESSAGE_ID)).first()
            message_id = F.col(MESSAGE_ID)
            existing = table.read_or_empty().filter(
                message_id.between(min_id, max_id) | message_id.isNull()
            )
            existing = existing.select(message_id.alias("_stored")).hint("merge")
            df = df.join(existing, message_id.eqNullSafe(F.col("_stored")), "left_anti")
        table.append(df)
        is_first_batch = False

    transform = partial(clean, spec=feed.spec, keep=[MESSAGE_ID])
    return config.for_each_batch(feed.messages(config), transform, write_batch)


def current_table(spark: SparkSession, path: str, spec: TableSpec) -> MergeOnReadTable:
    """Return the table of each record's latest version and its ``messages`` count."""
    key = spec.key.name
    extra_columns = {MESSAGE_ID: LongType(), "messages": LongType()}

    def merge_versions(versions: DataFrame) -> DataFrame:
        return keep_latest(
            versions, key, MESSAGE_ID, F.sum("messages").alias("messages")
        )

    return MergeOnReadTable(
        Buckets().below(yearly_store(spark, path, spec, **extra_columns)),
        key,
        merge_versions,
    )


def maintain_current_table(
    feed: Feed,
    destination: str,
    quarantine_path: str,
    config: Schedule,
    backlog: Backlog = Backlog(),
) -> StreamingQuery:
    """Upsert every batch of the feed into :func:`current_table`.

    An older message that arrives out of order is counted but overwrites nothing. Messages with a
    null key go to ``quarantine_path``. Each batch appends one row per key, and existing files are
    rewritten only when the appended rows exceed ``backlog``.
    """
    key = feed.spec.key.name
    table = current_table(feed.spark, destination, feed.spec)

    def transform(messages: DataFrame) -> DataFrame:
        cleaned = clean(messages, feed.spec, keep=[MESSAGE_ID]).withColumn(
            "messages", F.lit(1)
        )
        return Buckets().assign(cleaned, key)

    def write_batch(batch: MicroBatch) -> None:
        null_key_df = batch.rows.filter(col(key).isNull()).drop(
            "messages", Buckets().column
        )
        null_key_df = null_key_df.withColumn("batch", F.lit(batch.number))
        Dataset.like(null_key_df, quarantine_path, ["batch"]).overwrite_partitions(
            null_key_df
        )
        table.revise(batch.rows.filter(col(key).isNotNull()), batch.id, backlog)

    return config.for_each_batch(feed.messages(config), transform, write_batch)


def maintain_summary(
    messages: DataFrame,
    summarize: Combine,
    combine: Combine,
    table: Dataset,
    config: Schedule,
) -> StreamingQuery:
    """Incrementally maintain a summary table, updating old partitions as late rows arrive.

    ``summarize`` aggregates a micro-batch into rows of ``table``, and ``combine`` merges them
    with the existing rows. The table tracks applied batches, so replays are idempotent.
    """
    return config.for_each_batch(
        messages,
        summarize,
        lambda batch: merge_within_partitions(table, batch.rows, combine, batch.id),
    )


def make_sum_combiner(table: Dataset, *measures: str) -> Combine:
    """Return a combiner that sums ``measures``, grouped by all other columns."""
    group_columns = cols(name for name in table.schema.names if name not in measures)
    return lambda df: df.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def daily_checks_table(spark: SparkSession, path: str) -> Dataset:
    schema = (
        "received_day date, rule string, messages bigint, violations bigint, year int"
    )
    return Dataset(spark, path, StructType.fromDDL(schema), ("year",))


def maintain_daily_checks(
    feed: Feed, destination: str, config: Schedule
) -> StreamingQuery:
    """Maintain violation counts per rule and arrival day in :func:`daily_checks_table`."""
    table = daily_checks_table(feed.spark, destination)

    def summarize(messages: DataFrame) -> DataFrame:
        with_day = messages.withColumn(
            "received_day", truncate_to_day(F.col(RECEIVED_AT))
        )
        counts = count_violations(with_day, feed.spec.rules, by=["received_day"])
        counts = counts.withColumnRenamed("rows", "messages")
        return counts.withColumn("year", F.year("received_day"))

    combine = make_sum_combiner(table, "messages", "violations")
    return maintain_summary(feed.messages(config), summarize, combine, table, config)
