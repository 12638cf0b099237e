"""Raise alarms for labels that stop arriving on a feed.

Each label has a small state and an event-time timeout, so an alarm is raised when other messages
advance event time past its deadline. Tasks pre-aggregate their messages into sessions before the
shuffle, so frequent labels do not cause skew.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tableprep.functions.columns import col
from tableprep.functions.times import from_micros, to_micros
from tableprep.operators.cleaning import clean
from tableprep.sources.parquet import Dataset
from tableprep.streaming.feed import (
    ARRIVAL,
    MESSAGE_ID,
    RECEIVED_AT,
    Feed,
    with_watermark,
)
from tableprep.streaming.runtime import MicroBatch, Schedule

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SESSION_SCHEMA = "name string, first bigint, last bigint, messages bigint"
_STATE_SCHEMA = "last_seen bigint, messages bigint, raised boolean"
_EVENT_SCHEMA = "name string, last_seen {0}, resumed_at {0}, messages_before bigint"
_EVENT_COLUMNS = _EVENT_SCHEMA.split()[::2]
# Timeouts have millisecond precision, so they fire this much early; alarms() checks exact times.
_EARLY_MILLIS = 2


@dataclass(frozen=True)
class Silences:
    """Detects gaps in which a label was not received for longer than ``limit``.

    The table at ``path`` is an event log. Each batch adds a row per alarm it raises or closes, and
    a row with a null name for the current event time: the maximum arrival time so far. The feed
    should be delivered in arrival order. A message up to ``limit`` late is counted but does not
    update closed alarms. Older messages are dropped and counted in the query's progress metrics.
    """

    feed: Feed
    path: str
    limit: timedelta = timedelta(hours=168)

    def start(self, config: Schedule) -> StreamingQuery:
        spec = self.feed.spec
        limit = self.limit // timedelta(microseconds=1)
        deliveries = with_watermark(self.feed.deliveries(config), self.limit)
        arrivals = clean(
            deliveries, spec, keep=[MESSAGE_ID, RECEIVED_AT, ARRIVAL]
        ).select(
            MESSAGE_ID,
            col(spec.label.name).alias("name"),
            to_micros(F.col(RECEIVED_AT)).alias("at"),
            ARRIVAL,
        )
        arrivals = arrivals.dropDuplicates([MESSAGE_ID, ARRIVAL])
        schema = StructType.fromDDL(_SESSION_SCHEMA).add(arrivals.schema[ARRIVAL])
        sessions = arrivals.mapInArrow(partial(_sessionize_arrivals, limit), schema)
        events = sessions.groupBy("name").applyInPandasWithState(
            lambda key, frames, state: _update_gap_state(limit, key, frames, state),
            _EVENT_SCHEMA.format("bigint"),
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        timestamps = {
            name: from_micros(F.col(name)) for name in ("last_seen", "resumed_at")
        }

        def write_batch(batch: MicroBatch) -> None:
            self.log.overwrite_partitions(
                batch.rows.withColumn("batch", F.lit(batch.number))
            )

        return config.for_each_batch(
            events, lambda df: df.withColumns(timestamps), write_batch
        )

    @property
    def log(self) -> Dataset:
        schema = StructType.fromDDL(_EVENT_SCHEMA.format("timestamp_ntz")).add(
            "batch", "integer"
        )
        return Dataset(self.feed.spark, self.path, schema, ("batch",))

    def alarms(self) -> DataFrame:
        """Return one row per gap, with its ``name``, ``last_seen`` and ``messages_before`` count.

        ``resumed_at`` is null while the alarm is open.
        """
        log = self.log.read_or_empty()
        max_event_time = log.agg(F.max("last_seen")).scalar()
        gaps = log.where(F.col("name").isNotNull()).groupBy("name", "last_seen")
        latest = gaps.agg(
            *[F.max(n).alias(n) for n in ("resumed_at", "messages_before")]
        )
        return latest.where(
            F.coalesce("resumed_at", max_event_time) - self.limit > F.col("last_seen")
        )


def _sessionize_arrivals(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sessionize each batch by name, adding a null-name row for its latest arrival time."""
    for batch in batches:
        rows = batch.filter(batch["at"].is_valid())
        if not len(rows):
            continue
        name_codes = pc.dictionary_encode(
            rows["name"], null_encoding="encode"
        ).indices.to_numpy()
        times = rows["at"].to_numpy()
        order = np.lexsort((times, name_codes))
        boundaries = 1 + np.flatnonzero(
            (np.diff(name_codes[order]) != 0) | (np.diff(times[order]) > limit)
        )
        starts = np.append(0, boundaries)
        ends = np.append(boundaries, len(rows))
        first_rows = rows.take(np.append(order[starts], times.argmax()))
        last_rows = rows.take(np.append(order[ends - 1], times.argmax()))
        yield pa.record_batch(
            {
                "name": pa.concat_arrays(
                    [first_rows["name"][:-1], pa.nulls(1, rows["name"].type)]
                ),
                "first": first_rows["at"],
                "last": last_rows["at"],
                "messages": np.append(ends - starts, 0),
                ARRIVAL: last_rows[ARRIVAL],
            }
        )


def _update_gap_state(
    limit: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one name's state on new sessions or a timeout, and yield alarms raised or closed."""
    (name,), events = key, []
    last_seen, message_count, alarm_raised = state.getOption or (None, 0, False)
    columns = (
        [frame[column].tolist() for column in ("first", "last", "messages")]
        for frame in frames
    )
    for start, end, count in sorted(
        session for values in columns for session in zip(*values)
    ):
        if last_seen is None or end > last_seen:
            if last_seen is not None and (alarm_raised or start - last_seen > limit):
                events.append((name, last_seen, start, message_count))
            last_seen, alarm_raised = end, False
        message_count += count
    # The watermark lags event time by the limit, so it passes the last arrival at the deadline.
    timeout_ms = last_seen // 1000 - _EARLY_MILLIS
    if name is None:
        events = [(None, last_seen, None, message_count)]
    elif timeout_ms <= state.getCurrentWatermarkMs():
        alarm_raised = True
        events.append((name, last_seen, None, message_count))
    state.update((last_seen, message_count, alarm_raised))
    if name is not None and not alarm_raised:
        state.setTimeoutTimestamp(timeout_ms)
    if events:
        yield pd.DataFrame(events, columns=_EVENT_COLUMNS, dtype=object)
