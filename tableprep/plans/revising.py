"""Merge-on-read upserts whose cost scales with batch size, however many partitions the keys span.

Each batch appends one row per key without reading any stored rows. Reads merge these pending changes
with the base table. Compaction (``settle``) applies many batches to the store's partitions at once,
making them visible to any Parquet reader.
"""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableprep.functions.columns import col, cols
from tableprep.operators.cleaning import clean
from tableprep.operators.joins import lookups
from tableprep.operators.keys import keep_latest
from tableprep.plans.maintenance import Combine, feed_store, upsert
from tableprep.plans.report import Report
from tableprep.sources import filesystem
from tableprep.sources.buckets import Buckets
from tableprep.sources.parquet import Dataset
from tableprep.sources.revisions import RevisionStore
from tableprep.sources.scratch import materialize
from tableprep.spec import TableSpec


@dataclass(frozen=True)
class Backlog:
    """Size limit for pending changes: the larger of ``share`` times the store size and ``min_bytes``.

    Compaction may rewrite the whole store, so amortised write amplification is proportional to
    ``1 / share``, regardless of store size. The trade-off is that a larger ``share`` slows reads.
    """

    share: float = 0.1
    min_bytes: int = 64 * 2**20


NO_BACKLOG = Backlog(0, 0)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base ``store`` and its pending changes, merged at read time.

    ``combine`` must reduce its input to one row per ``key``, with the same result in one step or
    several, so the table's contents never depend on when it is compacted. Concurrent writers are not
    supported. After an interrupted compaction, call :meth:`revise` or :meth:`settle` before reading.
    """

    store: Dataset
    key: str
    combine: Combine

    def revise(
        self, changes: DataFrame, change_id: str, backlog_limit: Backlog = Backlog()
    ) -> None:
        """Append ``changes``, which must have no null keys. Idempotent per ``change_id``."""
        self.store.recover()
        if not self.store.has_applied(change_id):
            self._revisions.append(self.combine(changes), change_id)
        if self._exceeds(backlog_limit):
            self.settle()

    def read(self) -> DataFrame:
        """Return the current rows. Unchanged rows pass through, including duplicate and null keys."""
        stored_df = self.store.read_or_empty()
        pending_ids = self._revisions.waiting()
        if not pending_ids:
            return stored_df
        changes_df = materialize(self.combine(self._revisions.read(pending_ids)))
        keys_df = changes_df.select(col(self.key))
        matched_df, unmatched_df = lookups(
            stored_df, keys_df, [self.key], ["left_semi", "left_anti"]
        )
        merged_df = unmatched_df.unionByName(
            self.combine(matched_df.unionByName(changes_df))
        )
        return merged_df.select(*cols(stored_df.columns))

    def settle(self) -> None:
        """Compact all pending changes into the store, rewriting each affected partition once."""
        self.store.recover()
        if pending_ids := self._revisions.waiting():
            self.store.require_no_other_columns()
            self._revisions.require_no_other_columns(pending_ids)
            self.store.declare_schema()
            upsert(
                self.store,
                self._revisions.read(pending_ids),
                self.key,
                self.combine,
                pending_ids[0],
            )

    @property
    def _revisions(self) -> RevisionStore:
        return RevisionStore(self.store)

    def _exceeds(self, backlog_limit: Backlog) -> bool:
        """Return whether pending file sizes exceed the limit. List the store only above ``min_bytes``."""
        pending_ids = self._revisions.waiting()
        pending_bytes = (
            filesystem.source_bytes(self._revisions.read(pending_ids))
            if pending_ids
            else 0
        )
        if pending_bytes <= backlog_limit.min_bytes:
            return False
        return pending_bytes > backlog_limit.share * filesystem.source_bytes(
            self.store.read_or_empty()
        )


@dataclass(frozen=True)
class CorrectedStore:
    """A merge-on-read store that upserts raw messages like :func:`~tableprep.plans.maintenance.merge`.

    For each key, the message with the highest ``version`` replaces all stored rows across all years,
    so redeliveries, batch order and reruns after an interruption do not affect the result.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    version: str = "message_id"

    def add(
        self,
        messages: DataFrame,
        backlog_limit: Backlog = Backlog(),
        report_to: str | None = None,
    ) -> Report:
        """Append a batch's latest message per key. Null keys are skipped and reported in ``keyless``."""
        key = self.spec.key.name
        cleaned_df = clean(messages, self.spec, keep=[self.version])
        table = self._table()
        table.store.require_no_other_columns()
        report = Report(keyless=cleaned_df.filter(col(key).isNull())).save(report_to)
        if buckets := Buckets.of(self._years):
            cleaned_df = buckets.assign(cleaned_df, key)
        table.revise(
            cleaned_df.filter(col(key).isNotNull()), uuid.uuid4().hex, backlog_limit
        )
        return report

    def read(self) -> DataFrame:
        """Return the cleaned rows with all batches applied. Rows from a message carry its ``version``."""
        return self._table().read().select(*cols(self._years.schema.names))

    def settle(self) -> None:
        self._table().settle()

    @property
    def _years(self) -> Dataset:
        return feed_store(self.spark, self.path, self.spec, self.version)

    def _table(self) -> MergeOnReadTable:
        key = self.spec.key.name
        buckets = Buckets.of(self._years)
        store = buckets.below(self._years) if buckets else self._years
        return MergeOnReadTable(
            store, key, partial(keep_latest, key=key, version=self.version)
        )
