"""Track every version of each record (SCD Type 2) to support point-in-time queries."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tableprep.functions.columns import col, cols, make_unique_name
from tableprep.operators.cleaning import clean
from tableprep.operators.intervals import point_in_time_join
from tableprep.operators.joins import lookup, lookups
from tableprep.plans.report import Report
from tableprep.sources import filesystem
from tableprep.sources.parquet import Dataset, UnsafeDestinationError
from tableprep.sources.scratch import Materializer, materialize, temporary_tables
from tableprep.spec import TableSpec

_PERIOD_SCHEMA = StructType(
    [
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("message_id", LongType()),
    ]
)
_MESSAGES_PER_BLOCK = 2**16
_HOT_KEY_THRESHOLD = 2**10


@dataclass(frozen=True)
class History:
    """A history table with one row per version and contiguous validity period.

    A version is a cleaned row. It is valid from ``valid_from`` until ``valid_to`` (exclusive),
    which is null while the period is open. ``message_id`` identifies the message that opened the
    period, or is null if a dump did.

    Each dump writes the open periods and those closed since the previous dump. Closed periods are
    never rewritten. Messages go to an append-only log and are merged into the open periods on read
    until the next dump. The cost of ingesting a batch is therefore proportional to its size, and
    the result does not depend on batch boundaries. Replaying the latest batch is idempotent.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all validity periods, optionally filtered by the single-column ``keys`` table."""
        dump_count = len(self._dump_times())
        closed_periods = self._stored.read_or_empty().filter(
            f"dump <= {dump_count} AND is_open = 0"
        )
        closed_periods, (open_periods, messages) = self._periods(
            closed_periods
        ), self._since_dump(dump_count)
        if keys is not None:
            distinct_keys = materialize(keys.toDF("key").distinct())
            closed_periods = lookup(closed_periods, distinct_keys, ["key"], "left_semi")
            # Materialize these two so that each downstream step does not rescan the whole store.
            open_periods = materialize(
                lookup(open_periods, distinct_keys, ["key"], "left_semi")
            )
            messages = materialize(
                lookup(messages, distinct_keys, ["key"], "left_semi")
            )
        periods = closed_periods.unionByName(
            _advance_open_periods(open_periods, messages, materialize)
        )
        return periods.select("version.*", *_PERIOD_SCHEMA.names)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the versions that were current at ``timestamp``."""
        as_of_ts = _timestamp_literal(timestamp)
        valid_to = F.col("valid_to")
        is_current = (F.col("valid_from") <= as_of_ts) & (
            valid_to.isNull() | (valid_to > as_of_ts)
        )
        return self.read().filter(is_current).drop(*_PERIOD_SCHEMA.names)

    def versions_at(
        self, df: DataFrame, key: str, time_col: str, just_before: bool = False
    ) -> DataFrame:
        """Join each row of ``df`` to the versions of its ``key`` that were current at ``time_col``.

        Adds the version's non-key columns and ``valid_from``, following the semantics of
        :func:`~tableprep.operators.intervals.point_in_time_join`. With ``just_before``, changes at
        exactly that timestamp are excluded.
        """
        periods = self.read(df.select(col(key))).drop("message_id")
        names = [
            key if n == self.spec.key.name else make_unique_name(n, [key])
            for n in periods.columns
        ]
        periods = materialize(periods.toDF(*names))
        joined = point_in_time_join(
            df, periods, key, time_col, just_before, *names[-2:]
        )
        return joined.select(*cols(joined.columns[:-1]))

    def add_dump(
        self, raw: DataFrame, snapshot_time: datetime, report_to: str | None = None
    ) -> Report:
        """Apply a full snapshot, making its distinct versions the only current ones.

        Rows with a null key are reported as ``keyless``.
        """
        dump_times = self._dump_times()
        snapshot_ts = _timestamp_literal(snapshot_time)
        open_periods, messages = self._since_dump(len(dump_times))
        has_later_messages = not messages.filter(
            F.col("arrived") > snapshot_ts
        ).isEmpty()
        if has_later_messages or max(dump_times, default=snapshot_time) > snapshot_time:
            raise ValueError(f"the history already goes beyond {snapshot_time}")
        rows, report = self._keyed(clean(raw, self.spec), report_to)
        is_open = F.col("valid_to").isNull()
        dump_number = len(dump_times) + 1
        with temporary_tables(self.spark) as checkpoint:
            existing = _advance_open_periods(open_periods, messages, checkpoint)
            incoming = rows.select("key", "version", F.lit(True).alias("offered"))
            versions = existing.filter(is_open).unionByName(
                incoming, allowMissingColumns=True
            )
            periods = versions.groupBy("key", "version").agg(
                F.coalesce(F.max("valid_from"), snapshot_ts).alias("valid_from"),
                F.when(F.count("offered") == 0, snapshot_ts).alias("valid_to"),
                F.max("message_id").alias("message_id"),
            )
            periods = existing.filter(~is_open).unionByName(periods)
            flat = periods.select(
                "version.*", *_PERIOD_SCHEMA.names, is_open.cast("int").alias("is_open")
            )
            writer = flat.write.partitionBy("is_open").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                f"{self._stored.path}/dump={dump_number}",
                "overwrite",
                compression="snappy",
            )
        # This marker commits the dump, so a failure before here leaves the history unchanged.
        filesystem.write_text(
            self.spark, f"{self.path}/dumps/{dump_number}", snapshot_time.isoformat()
        )
        self._stored.empty_partition(dump_number - 1, 1)
        return report

    def add_feed(
        self, messages: DataFrame, not_before: datetime, report_to: str | None = None
    ) -> Report:
        """Ingest raw records with ``message_id`` and ``received_at``, exactly once and in order.

        Each message makes its version the only current one for its key. It takes effect at the
        key's latest arrival time so far, but no earlier than ``not_before`` or the latest dump.
        Messages with a null key are reported as ``keyless``.
        """
        dump_times = self._dump_times()
        message_id = F.col("message_id")
        cleaned = clean(messages, self.spec, keep=["message_id", "received_at"])
        rows, report = self._keyed(cleaned, report_to)
        arrival_time = F.greatest(
            F.max("received_at"), _timestamp_literal(max([not_before, *dump_times]))
        )
        new_messages = rows.groupBy(message_id, "version").agg(
            arrival_time.alias("arrived")
        )
        if self._log.partitions():
            min_id, max_id = rows.agg(F.min(message_id), F.max(message_id)).first()
            logged_ids = (
                self._log.read_or_empty()
                .filter(message_id.between(min_id, max_id))
                .select(message_id)
            )
            new_messages = new_messages.join(
                logged_ids.hint("merge"), "message_id", "left_anti"
            )
        self._log.append(
            new_messages.select("*", "version.*", F.lit(len(dump_times)).alias("dump"))
        )
        return report

    @property
    def _stored(self) -> Dataset:
        return self._table("periods", _PERIOD_SCHEMA, "dump", "is_open")

    @property
    def _log(self) -> Dataset:
        """The message log, partitioned by the number of the preceding dump."""
        metadata_schema = (
            StructType().add("message_id", "long").add("arrived", "timestamp_ntz")
        )
        return self._table("messages", metadata_schema, "dump")

    def _table(
        self, name: str, metadata_schema: StructType, *partition_cols: str
    ) -> Dataset:
        version_fields = [
            field for field in self.spec.clean_schema if field.name != self.spec.year
        ]
        partition_fields = [
            StructField(column, IntegerType()) for column in partition_cols
        ]
        schema = StructType([*version_fields, *metadata_schema, *partition_fields])
        return Dataset(self.spark, f"{self.path}/{name}", schema, partition_cols)

    def _dump_times(self) -> list[datetime]:
        for name in filesystem.names_in(self.spark, self.path):
            if name not in ("dumps", "periods", "messages") and name[0] not in "_.":
                raise UnsafeDestinationError(
                    f"{self.path} holds {name}, which is no part of a history"
                )
        marker_dir = f"{self.path}/dumps"
        dump_numbers = filter(str.isdigit, filesystem.names_in(self.spark, marker_dir))
        timestamps = (
            filesystem.read_text(self.spark, f"{marker_dir}/{n}") for n in dump_numbers
        )
        return sorted(map(datetime.fromisoformat, timestamps))

    def _since_dump(self, dump_number: int) -> tuple[DataFrame, DataFrame]:
        """Return a dump's open periods and the messages logged after it."""
        open_periods = self._stored.read_or_empty().filter(
            f"dump = {dump_number} AND is_open = 1"
        )
        # A literal null valid_to lets Spark skip this scan when only closed periods are queried.
        open_periods = open_periods.withColumn(
            "valid_to", F.lit(None).cast("timestamp_ntz")
        )
        messages = self._log.read_or_empty().filter(f"dump = {dump_number}")
        key = col(self.spec.key.name).alias("key")
        return self._periods(open_periods), messages.select(
            key, self._version(), "message_id", "arrived"
        )

    def _keyed(
        self, cleaned: DataFrame, report_to: str | None
    ) -> tuple[DataFrame, Report]:
        key = col(self.spec.key.name)
        report = Report(keyless=cleaned.filter(key.isNull())).save(report_to)
        extra_cols = [
            name for name in cleaned.columns if name not in self.spec.clean_columns
        ]
        rows = cleaned.filter(key.isNotNull()).select(
            key.alias("key"), self._version(), *extra_cols
        )
        return rows, report

    def _version(self) -> Column:
        names = [name for name in self.spec.clean_columns if name != self.spec.year]
        return F.struct(*cols(names)).alias("version")

    def _periods(self, stored: DataFrame) -> DataFrame:
        return stored.select(
            col(self.spec.key.name).alias("key"), self._version(), *_PERIOD_SCHEMA.names
        )


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _build_all_periods(messages: DataFrame, keep: Materializer) -> DataFrame:
    """Build validity periods for all keys. Only hot keys incur the cost of block partitioning."""
    hot_keys = keep(
        messages.groupBy("key").count().filter(F.col("count") > _HOT_KEY_THRESHOLD)
    )
    if hot_keys.isEmpty():
        return _build_periods(messages, in_blocks=False)
    cold_messages, hot_messages = lookups(
        messages, hot_keys, ["key"], ["left_anti", "left_semi"]
    )
    return _build_periods(cold_messages, in_blocks=False).unionByName(
        _build_periods(hot_messages, in_blocks=True)
    )


def _build_periods(messages: DataFrame, in_blocks: bool) -> DataFrame:
    """Build a period for each message that changes its key's version or is the key's ``first``."""
    lookback_cols = {
        "previous": F.struct("message_id", "version"),
        "clock": F.col("arrived"),
    }
    rows = _with_running_extremes(messages, lookback_cols, in_blocks, later=False)
    changes = rows.filter(
        ~F.col("previous.version").eqNullSafe(F.col("version"))
    ).select(
        "key",
        "version",
        F.greatest("arrived", "clock").alias("valid_from"),
        "message_id",
        F.col("previous").isNull().alias("first"),
    )
    return _with_running_extremes(
        changes, {"valid_to": F.col("valid_from")}, in_blocks, later=True
    )


def _advance_open_periods(
    open_periods: DataFrame, messages: DataFrame, keep: Materializer
) -> DataFrame:
    """Apply messages to the open periods and add new ones. An unchanged version extends its period."""
    if messages.isEmpty():
        return open_periods
    new_periods = keep(_build_all_periods(messages, keep))
    first_periods = new_periods.filter("first")
    later_periods = new_periods.filter("NOT first").drop("first")
    end_times = first_periods.select("key", F.col("valid_from").alias("valid_to"))
    has_key = F.col("key").isNotNull()
    has_end = F.col("valid_to").isNotNull()
    # These filters remove no rows. Spark would otherwise infer them for only one of the two uses
    # of this join, preventing scan and shuffle reuse.
    current = lookup(
        open_periods.drop("valid_to").filter(has_key),
        end_times.filter(has_end),
        ["key"],
    )
    updated = _merge_adjacent_periods(current.filter(has_end), first_periods)
    return current.filter(~has_end).unionByName(updated).unionByName(later_periods)


def _merge_adjacent_periods(
    closed_periods: DataFrame, next_periods: DataFrame
) -> DataFrame:
    """Combine both tables, merging adjacent periods that have the same key and version."""
    period = F.struct(*_PERIOD_SCHEMA.names)
    old = F.col("old")
    new = F.col("new")
    closed_periods = closed_periods.select("key", "version", period.alias("old"))
    next_periods = next_periods.select("key", "version", period.alias("new"))
    pairs = closed_periods.join(next_periods.hint("merge"), ["key", "version"], "full")
    earliest = F.coalesce(old, new)
    latest = F.coalesce(new, old)
    return pairs.select(
        "key",
        "version",
        earliest["valid_from"].alias("valid_from"),
        latest["valid_to"].alias("valid_to"),
        earliest["message_id"].alias("message_id"),
    )


def _with_running_extremes(
    df: DataFrame, values: Mapping[str, Column], in_blocks: bool, later: bool
) -> DataFrame:
    """Add each value's max over a key's preceding messages, or min over following ones if ``later``.

    With ``in_blocks``, blocks of message ids are pre-aggregated to spread a hot key across many
    tasks. Rows with a null message id are dropped.
    """
    agg_fn, combine, order = (
        (F.min, F.least, F.desc) if later else (F.max, F.greatest, F.asc)
    )
    frame = (Window.unboundedPreceding, -1)
    if not in_blocks:
        key_window = (
            Window.partitionBy("key").orderBy(order("message_id")).rowsBetween(*frame)
        )
        running_cols = {
            name: agg_fn(value).over(key_window) for name, value in values.items()
        }
        return df.withColumns(running_cols).filter(F.col("message_id").isNotNull())
    df = df.withColumn("block", F.expr(f"message_id div {_MESSAGES_PER_BLOCK}"))
    blocks = df.groupBy("key", "block").agg(
        *[agg_fn(v).alias(n) for n, v in values.items()]
    )
    across_blocks = (
        Window.partitionBy("key").orderBy(order("block")).rowsBetween(*frame)
    )
    within_block = (
        Window.partitionBy("key", "block")
        .orderBy(order("message_id"))
        .rowsBetween(*frame)
    )
    block_prefixes = blocks.withColumns(
        {name: agg_fn(name).over(across_blocks) for name in values}
    )
    running_cols = {
        n: combine(F.col(n), agg_fn(v).over(within_block)) for n, v in values.items()
    }
    return (
        df.join(block_prefixes.hint("merge"), ["key", "block"])
        .withColumns(running_cols)
        .drop("block")
    )
