"""Start streaming queries and assign micro-batch ids that are stable across replays."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tableprep.sources import filesystem
from tableprep.sources.scratch import temporary_tables
from tableprep.sources.settings import session_settings

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. It keeps the same ``number`` and ``id`` when replayed after a restart."""

    rows: DataFrame
    number: int
    id: str


@dataclass(frozen=True)
class Schedule:
    """Checkpoint, trigger and state settings for a streaming query.

    Attributes:
        checkpoint: A directory on shared storage, unique to this query. Restarts resume from it.
        interval: The trigger interval, e.g. ``"5 minutes"``. If unset, the query processes the
            available data and stops.
        max_batch_bytes: Caps the micro-batch size, so that a backlog is processed incrementally.
        state_partitions: Fixed at the first start; defaults to the session's shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.option("maxBytesPerTrigger", self.max_batch_bytes)

    def state(self, spark: SparkSession, after_batch: int | None = None) -> DataFrame:
        """Read the state store's ``key`` and ``value`` rows, by default as of the latest batch."""
        options = {} if after_batch is None else {"batchId": after_batch}
        return spark.read.format("statestore").load(self.checkpoint, **options)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, using the on-disk RocksDB state store unless the session overrides it."""
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session settings on start, so they can be restored immediately.
        with session_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: Callable[[MicroBatch], None],
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch, materialize it and pass it to ``write_batch``.

        The batch is computed exactly once, as stateful queries require, even if ``write_batch``
        reads it repeatedly or skips it.
        """
        spark = stream.sparkSession

        def process_batch(df: DataFrame, batch_number: int) -> None:
            query_id = json.loads(
                filesystem.read_text(spark, f"{self.checkpoint}/metadata")
            )["id"]
            with temporary_tables(spark) as materialize:
                write_batch(
                    MicroBatch(
                        materialize(transform(df)),
                        batch_number,
                        f"{query_id}-{batch_number}",
                    )
                )

        return self.start(spark, stream.writeStream.foreachBatch(process_batch))
