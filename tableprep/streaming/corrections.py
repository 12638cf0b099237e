"""Match each correction on a feed to the message that it corrects.

Messages stay in the state store, each under its own key, until the watermark rules out further
corrections. Every batch is joined to that state on the record key and a time range. Spark's
built-in stream-stream join would keep all messages for a record in one task and emit every
pair; :func:`~tableprep.operators.intervals.preceding_within` avoids both.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tableprep.functions.columns import col, cols, concat_flag_names
from tableprep.operators.intervals import preceding_within
from tableprep.operators.joins import lookup
from tableprep.sources.parquet import Dataset
from tableprep.sources.scratch import Materializer, temporary_tables
from tableprep.streaming.feed import (
    ARRIVAL,
    MESSAGE_ID,
    RECEIVED_AT,
    Feed,
    with_watermark,
)
from tableprep.streaming.runtime import MicroBatch, Schedule

PAIRED = "paired"
TOO_LATE = "too_late"
OVERDUE = "overdue"

_CORRECTED_MESSAGE_ID = "corrected_message_id"
_OUTCOME_SCHEMA = (
    f"{_CORRECTED_MESSAGE_ID} bigint, changed_columns string, outcome string, batch int"
)


@dataclass(frozen=True)
class Corrections:
    """Classifies a feed's messages and stores the results under ``path``, partitioned by outcome.

    ``paired``
        The message corrects its predecessor: the message with the next lower id among those for
        the same record that were received up to ``horizon`` before it.
    ``too_late``
        It has no predecessor and was received more than ``horizon`` after the record's timestamp.
    ``overdue``
        It was delivered behind the watermark, where duplicates and new messages look the same.

    Other messages, and those with a null key, produce no row. Results are independent of batching
    and restarts as long as no message is delivered more than ``lateness`` behind the latest. Each
    batch scans the state once and writes only its own outcomes.
    """

    feed: Feed
    path: str
    horizon: timedelta = timedelta(hours=720)
    lateness: timedelta = timedelta(0)

    def start(self, config: Schedule) -> StreamingQuery:
        spark = self.feed.spark
        columns = self.feed.schema.names
        deliveries = self.feed.deliveries(config).filter(col(self._key).isNotNull())
        # Duplicates match on every column, so the state key is the whole message.
        deduplicated = with_watermark(
            deliveries, self.horizon + self.lateness
        ).dropDuplicates()
        stream = deduplicated.unionByName(deliveries, allowMissingColumns=True)

        def deduplicate_and_flag_new(df: DataFrame) -> DataFrame:
            return df.groupBy(*cols(columns)).agg(
                (F.count(ARRIVAL) > 0).alias("is_new")
            )

        def write_batch(batch: MicroBatch) -> None:
            if batch.rows.isEmpty():
                return
            state_df = (
                self.held(config, batch.number - 1)
                if batch.number
                else batch.rows.limit(0)
            )
            with temporary_tables(spark) as materialize:
                outcomes = self._judge(batch.rows, state_df, materialize)
                self._log.overwrite_partitions(
                    outcomes.withColumn("batch", F.lit(batch.number))
                )

        return config.for_each_batch(stream, deduplicate_and_flag_new, write_batch)

    def held(self, config: Schedule, after_batch: int | None = None) -> DataFrame:
        """Return the still-correctable messages in state, by default as of the latest batch."""
        return config.state(self.feed.spark, after_batch).select("key.*").drop(ARRIVAL)

    def outcomes(self) -> DataFrame:
        """Return one row per paired or too-late message, with ``changed_columns`` for pairs.

        If a closer predecessor arrives after a message was classified, the latest outcome is used.
        """
        classified = self._log.read_or_empty().filter(F.col("outcome") != OVERDUE)
        latest_outcome = F.max_by(
            F.struct("outcome", _CORRECTED_MESSAGE_ID, "changed_columns"), "batch"
        )
        key_name = self.feed.spec.key.name
        by_message = classified.groupBy(MESSAGE_ID, col(self._key).alias(key_name))
        return by_message.agg(latest_outcome.alias("verdict")).select(
            MESSAGE_ID, col(key_name), "verdict.*"
        )

    def set_aside(self, outcome: str = TOO_LATE) -> DataFrame:
        """Return the raw messages with the given outcome: too late (the default) or overdue."""
        log = self._log.read_or_empty()
        columns = cols(self.feed.schema.names)
        messages = log.filter(F.col("outcome") == outcome)
        if outcome == TOO_LATE:
            paired = log.filter(F.col("outcome") == PAIRED)
            messages = messages.join(paired.hint("merge"), MESSAGE_ID, "left_anti")
        return messages.select(*columns).distinct()

    def account(self, config: Schedule) -> DataFrame:
        """Return one row of message counts per outcome, plus those still in state (``held``)."""
        statuses = (
            self.outcomes()
            .select("outcome")
            .union(self.set_aside(OVERDUE).select(F.lit(OVERDUE)))
            .union(self.held(config).select(F.lit("held")))
        )
        names = (PAIRED, TOO_LATE, OVERDUE, "held")
        return statuses.agg(
            *[F.count_if(F.col("outcome") == name).alias(name) for name in names]
        )

    @property
    def _key(self) -> str:
        return self.feed.spec.key.raw

    @property
    def _log(self) -> Dataset:
        schema = StructType([*self.feed.schema, *StructType.fromDDL(_OUTCOME_SCHEMA)])
        return Dataset(self.feed.spark, self.path, schema, ("outcome", "batch"))

    def _judge(
        self, batch_df: DataFrame, state_df: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Classify a batch's new messages, and any messages in state whose predecessor is new."""
        spec = self.feed.spec
        is_new = F.col("is_new")
        received_at = F.col(RECEIVED_AT)
        affected_keys = batch_df.groupBy(col(self._key))
        affected_keys = keep(
            affected_keys.agg(F.min(F.when(is_new, received_at)).alias("since"))
        )
        history = state_df.withColumn("is_new", F.lit(False)).unionByName(
            batch_df.filter(is_new)
        )
        history = keep(lookup(history, affected_keys, [self._key], "inner"))

        candidates = history.filter(received_at >= F.col("since"))
        matches = preceding_within(
            candidates, history, self._key, MESSAGE_ID, RECEIVED_AT, self.horizon, keep
        ).toDF(MESSAGE_ID, _CORRECTED_MESSAGE_ID)
        predecessors = history.select(
            F.col(MESSAGE_ID).alias(_CORRECTED_MESSAGE_ID),
            F.struct("*").alias("partner"),
        )
        matches = matches.join(predecessors.hint("merge"), _CORRECTED_MESSAGE_ID)
        predecessor = F.col("partner")
        change_flags = {
            name: ~col(name).eqNullSafe(predecessor[name]) for name in spec.raw_columns
        }
        is_too_late = received_at - self.horizon > col(spec.time.raw)
        outcomes = (
            candidates.join(matches.hint("merge"), MESSAGE_ID, "left")
            .filter(is_new | predecessor["is_new"])
            .withColumn(
                "changed_columns",
                F.when(predecessor.isNotNull(), concat_flag_names(change_flags)),
            )
            .withColumn(
                "outcome",
                F.when(predecessor.isNotNull(), PAIRED).when(is_too_late, TOO_LATE),
            )
        )
        overdue = batch_df.filter(~is_new).join(
            history.hint("merge"), MESSAGE_ID, "left_anti"
        )
        overdue = overdue.withColumn("outcome", F.lit(OVERDUE))
        return outcomes.dropna(subset="outcome").unionByName(
            overdue, allowMissingColumns=True
        )
