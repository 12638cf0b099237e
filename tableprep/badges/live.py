"""Streaming aggregates over the award feed. Late messages update them and are never dropped."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tableprep.badges.spec import CLASS, DATE, GOLD, USER
from tableprep.functions.times import truncate_to_day, to_micros
from tableprep.sources.buckets import Buckets
from tableprep.sources.parquet import Dataset
from tableprep.streaming.feed import (
    RECEIVED_AT,
    Feed,
    maintain_summary,
    make_sum_combiner,
)
from tableprep.streaming.runtime import Schedule


def get_daily_awards_table(spark: SparkSession, path: str) -> Dataset:
    schema = "award_day date, raw_class bigint, n bigint, late bigint, badge_year int"
    return Dataset(spark, path, StructType.fromDDL(schema), ("badge_year",))


def maintain_daily_awards(
    feed: Feed,
    destination: str,
    config: Schedule,
    late_after: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain total and ``late`` message counts by award day and class."""
    table = get_daily_awards_table(feed.spark, destination)
    event_time = F.col(DATE.raw)

    def aggregate_batch(messages_df: DataFrame) -> DataFrame:
        return (
            messages_df.filter(event_time.isNotNull())
            .groupBy(
                truncate_to_day(event_time).alias("award_day"),
                F.col(CLASS.raw).alias("raw_class"),
            )
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col(RECEIVED_AT) > event_time + late_after).alias("late"),
            )
            .withColumn("badge_year", F.year("award_day"))
        )

    combine = make_sum_combiner(table, "n", "late")
    return maintain_summary(
        feed.messages(config), aggregate_batch, combine, table, config
    )


@dataclass(frozen=True)
class BurstTracker:
    """Sessionize each user's awards, with at most ``gap`` between consecutive awards.

    The table at ``path`` stores every session, however short, because a late message can extend or
    merge any of them. Stored sessions are split at year boundaries, which limits a window partition
    to one row per ``gap`` in a year, regardless of the user's message count. Each year partition is
    split into ``buckets`` by user, and a batch rewrites only the buckets containing its users.
    """

    spark: SparkSession
    path: str
    gap: timedelta = timedelta(minutes=30)
    buckets: Buckets = Buckets(keys=2**20)

    @property
    def table(self) -> Dataset:
        schema = StructType.fromDDL(
            "user_id bigint, first_date timestamp_ntz, last_date timestamp_ntz, "
            "n bigint, gold bigint, badge_year int"
        )
        return self.buckets.below(
            Dataset(self.spark, self.path, schema, ("badge_year",))
        )

    def maintain(self, feed: Feed, config: Schedule) -> StreamingQuery:
        def combine(sessions_df: DataFrame) -> DataFrame:
            return self.buckets.assign(
                self._joined(sessions_df, ["user_id", "badge_year"]), "user_id"
            )

        return maintain_summary(
            feed.messages(config), self._slots, combine, self.table, config
        )

    def read(self, min_messages: int = 3) -> DataFrame:
        """Return sessions with at least ``min_messages`` messages, including open sessions."""
        sessions_df = self.table.read_or_empty().drop(self.buckets.column)
        padded_start = F.col("first_date") - self.gap
        padded_end = F.col("last_date") + self.gap
        near_year_boundary = F.year(padded_start) != F.year(padded_end)
        merged_df = self._joined(sessions_df.filter(near_year_boundary), ["user_id"])
        bursts_df = (
            sessions_df.filter(~near_year_boundary)
            .drop("badge_year")
            .unionByName(merged_df)
        )
        return bursts_df.filter(F.col("n") >= min_messages)

    def _slots(self, messages_df: DataFrame) -> DataFrame:
        """Pre-aggregate by user and ``gap``-sized tumbling window, which never spans sessions."""
        event_time = F.col(DATE.raw)
        micros = to_micros(event_time)
        window_start = micros - F.pmod(
            micros, F.lit(self.gap // timedelta(microseconds=1))
        )
        return (
            messages_df.filter(event_time.isNotNull() & (F.col(USER.raw) >= 0))
            .groupBy(
                F.col(USER.raw).alias("user_id"),
                F.year(event_time).alias("badge_year"),
                window_start,
            )
            .agg(
                F.min(event_time).alias("first_date"),
                F.max(event_time).alias("last_date"),
                F.count("*").alias("n"),
                F.count_if(F.col(CLASS.raw) == GOLD).alias("gold"),
            )
            .transform(self.buckets.assign, "user_id")
            .select(*self.table.schema.names)
        )

    def _joined(
        self, sessions_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        """Merge sessions that overlap or are within ``gap`` of each other."""
        window = Window.partitionBy(*partition_cols).orderBy("first_date", "last_date")
        max_prior_end = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = max_prior_end.isNull() | (
            F.col("first_date") > max_prior_end + self.gap
        )
        return (
            sessions_df.withColumn(
                "opening", F.when(is_new_session, F.col("first_date"))
            )
            .withColumn("opening", F.max("opening").over(window))
            .groupBy(*partition_cols, F.col("opening").alias("first_date"))
            .agg(
                F.max("last_date").alias("last_date"),
                F.sum("n").alias("n"),
                F.sum("gold").alias("gold"),
            )
        )
