"""Refresh, upsert into and compact a published store, rewriting as few partitions as possible."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tableprep.functions.columns import col, cols, total
from tableprep.operators.cleaning import clean
from tableprep.operators.comparing import (
    compare_fingerprints,
    compute_fingerprints,
    roll_up_actions,
)
from tableprep.operators.joins import lookup, lookups
from tableprep.operators.keys import keep_latest
from tableprep.plans.publish import yearly_store
from tableprep.plans.report import Report, VerificationError
from tableprep.sources.buckets import Buckets
from tableprep.sources.parquet import Dataset
from tableprep.sources.revisions import RevisionStore
from tableprep.sources.scratch import temporary_tables
from tableprep.spec import TableSpec

Combine = Callable[[DataFrame], DataFrame]


def read_years(store: Dataset, first: int, last: int) -> DataFrame:
    """Read the years ``first`` to ``last``, inclusive. Partition pruning skips all other years."""
    return store.read().filter(col(store.partition_by[0]).between(first, last))


def refresh(
    raw: DataFrame,
    destination: str,
    spec: TableSpec,
    report_to: str | None = None,
    new_buckets: Buckets | None = None,
) -> Report:
    """Sync the store with a new dump, leaving the files of unchanged partitions untouched.

    A partition is a year, or a bucket within a year if the store is bucketed. Partitions are
    compared by a fingerprint of their cleaned rows, without shuffling the rows. ``folders`` and
    ``years`` report which were added, removed, kept or replaced. Rewritten rows lose their message
    version. The plan is based on the store's current state, so a rerun completes an interrupted
    refresh. A store with no partitions yet is partitioned by year, then by ``new_buckets`` if given.
    """
    store, buckets = _resolve_bucket_layout(
        yearly_store(raw.sparkSession, destination, spec), new_buckets
    )
    store.recover()
    RevisionStore(store).require_settled()
    cleaned_df = clean(raw, spec)
    partition_cols = store.partition_by
    if buckets:
        cleaned_df = buckets.assign(cleaned_df, spec.key.name)
    fingerprints = Report(
        stored=compute_fingerprints(store.read_or_empty(), *partition_cols),
        wanted=compute_fingerprints(cleaned_df, *partition_cols),
    ).fetch()
    plan_df = compare_fingerprints(
        fingerprints["stored"], fingerprints["wanted"], *partition_cols
    )
    report = (
        Report(years=roll_up_actions(plan_df, spec.year), folders=plan_df)
        .fetch()
        .save(report_to)
    )

    actions = report["folders"].select("action", *cols(partition_cols)).collect()
    to_write = [
        tuple(partition)
        for action, *partition in actions
        if action in ("added", "replaced")
    ]
    to_remove = [
        tuple(partition) for action, *partition in actions if action == "removed"
    ]
    if to_write:
        store.overwrite_partitions(cleaned_df.filter(store.in_leaves(to_write)))
    for partition in to_remove:
        store.empty_partition(*partition)

    if to_write or to_remove:
        is_affected = store.in_leaves(to_write + to_remove)
        _verify_fingerprints(
            fingerprints["wanted"].filter(is_affected),
            store.read_or_empty().filter(is_affected),
            partition_cols,
        )
    return report


def feed_store(
    spark: SparkSession, path: str, spec: TableSpec, version: str
) -> Dataset:
    """Return the yearly store with a ``version`` column for each row's source message, if any."""
    return yearly_store(spark, path, spec, **{version: LongType()})


def write_bucketed_store(
    raw: DataFrame, destination: str, spec: TableSpec, buckets: Buckets = Buckets()
) -> Dataset:
    """Overwrite ``destination`` with the cleaned table, partitioned by year and then by key bucket.

    A :func:`merge` into this store reads and rewrites only the buckets of the incoming keys.
    """
    store = buckets.below(yearly_store(raw.sparkSession, destination, spec))
    store.overwrite(buckets.assign(clean(raw, spec), spec.key.name))
    return store


def merge(
    messages: DataFrame,
    destination: str,
    spec: TableSpec,
    version: str = "message_id",
    report_to: str | None = None,
) -> Report:
    """Upsert new and corrected raw records into the store.

    For each key, the message with the highest ``version`` replaces all stored rows, unless the
    store already holds a later one. The merge is therefore idempotent and unaffected by
    redeliveries or row order. Messages with a null key are skipped and reported in ``keyless``.

    A new store uses the layout of :func:`write_bucketed_store`. In an unbucketed store, every year
    is scanned for the keys and affected years are rewritten in full. For frequent batches or widely
    spread keys, :class:`~tableprep.plans.revising.CorrectedStore` defers the rewrite.
    """
    key = spec.key.name
    store = feed_store(messages.sparkSession, destination, spec, version)
    columns = store.schema.names
    cleaned_df = clean(messages, spec, keep=[version])
    report = Report(keyless=cleaned_df.filter(col(key).isNull())).save(report_to)
    if buckets := Buckets.of(store):
        store = buckets.below(store)
        cleaned_df = buckets.assign(cleaned_df, key)
    store.require_no_other_columns()
    RevisionStore(store).require_settled()
    store.declare_schema()
    deduplicate = partial(keep_latest, key=key, version=version)
    upsert(store, cleaned_df.filter(col(key).isNotNull()), key, deduplicate)
    return Report(report, stored=store.read_or_empty().select(*cols(columns)))


def upsert(
    store: Dataset,
    changes: DataFrame,
    key: str,
    combine: Combine,
    change_id: str | None = None,
) -> None:
    """Upsert ``changes`` by ``key``, merging them with the matching stored rows using ``combine``.

    ``changes`` must have no null keys, and ``combine`` must reduce its input to one row per key. A
    row can move between years but not between buckets, so only the buckets in ``changes`` are
    scanned, and only partitions that gain or lose rows are rewritten. The upsert is skipped if the
    store has already applied ``change_id``.
    """
    store.recover()
    if change_id and store.has_applied(change_id):
        return
    with temporary_tables(store.spark) as materialize:
        changes = materialize(combine(changes))
        keys_df = changes.select(col(key))
        target_df = store.read_or_empty()
        for bucket_col in store.partition_by[1:]:
            bucket_ids = [
                value
                for (value,) in changes.select(col(bucket_col)).distinct().collect()
            ]
            target_df = target_df.filter(col(bucket_col).isin(bucket_ids))
        matched_df, unmatched_df = lookups(
            target_df, keys_df, [key], ["left_semi", "left_anti"]
        )
        versions_df = materialize(matched_df).unionByName(changes)
        affected_partitions = store.leaves_of(versions_df)
        if affected_partitions:
            merged_df = unmatched_df.filter(
                store.in_leaves(affected_partitions)
            ).unionByName(combine(versions_df))
            store.rewrite(merged_df, affected_partitions, change_id=change_id)


def merge_within_partitions(
    store: Dataset, changes: DataFrame, combine: Combine, change_id: str
) -> None:
    """Like :func:`upsert`, but for rows that never change partition, so no join is needed."""
    store.recover()
    if store.has_applied(change_id):
        return
    affected_partitions = store.leaves_of(changes)
    if affected_partitions:
        versions_df = (
            store.read_or_empty()
            .filter(store.in_leaves(affected_partitions))
            .unionByName(changes)
        )
        store.rewrite(combine(versions_df), affected_partitions, change_id=change_id)


def compact(
    store: Dataset, max_file_rows: int = 500_000, report_to: str | None = None
) -> Report:
    """Compact each fragmented partition into the fewest files that ``max_file_rows`` allows.

    A row's position in its partition is its file's offset plus its index in that file, so rows are
    packed into full files without a sort and a large year is written by many tasks. The new files
    are verified before the old ones are deleted, so an interruption loses no data. The
    ``partitions`` section reports row and file counts before and after compaction.
    """
    store, _ = _resolve_bucket_layout(store)
    partition_cols = store.partition_by
    store.require_no_other_columns()
    store.recover()
    with temporary_tables(store.spark) as materialize:
        stored_df = store.read()
        files_df = materialize(_count_rows_per_file(stored_df, partition_cols))
        stats_before_df = _partition_stats(files_df, partition_cols, "before")
        min_files = F.ceil(F.col("rows_before") / max_file_rows)
        needs_compaction = (F.col("files_before") > min_files) | (
            F.col("largest") > max_file_rows
        )
        affected_partitions = store.leaves_of(stats_before_df.filter(needs_compaction))
        if affected_partitions:
            is_affected = store.in_leaves(affected_partitions)
            affected_df = stored_df.filter(is_affected)
            expected_df = compute_fingerprints(affected_df, *partition_cols)
            # The window runs over a partition's files, not its rows.
            file_window = Window.partitionBy(*cols(partition_cols)).orderBy("_file")
            offset = F.sum("rows").over(file_window) - F.col("rows")
            offsets_df = materialize(
                files_df.filter(is_affected).select("_file", offset.alias("_offset"))
            )
            indexed_df = affected_df.select(
                "*", _source_file_path(), F.col("_metadata.row_index").alias("_index")
            )
            target_file = F.expr(f"(_offset + _index) div {max_file_rows}")
            store.rewrite(
                lookup(indexed_df, offsets_df, ["_file"], "inner").repartition(
                    *cols(partition_cols), target_file
                ),
                affected_partitions,
                max_file_rows=max_file_rows,
                verify=lambda staged_df: _verify_fingerprints(
                    expected_df, staged_df, partition_cols
                ),
            )
        stats_after_df = _partition_stats(
            _count_rows_per_file(store.read(), partition_cols), partition_cols, "after"
        )
        metric_cols = ["rows_before", "rows_after", "files_before", "files_after"]
        stats = stats_before_df.unionByName(
            stats_after_df, allowMissingColumns=True
        ).groupBy(*cols(partition_cols))
        stats = stats.agg(*[total(name).alias(name) for name in metric_cols])
        return Report(partitions=stats).fetch().save(report_to)


def _resolve_bucket_layout(
    store: Dataset, new_buckets: Buckets | None = None
) -> tuple[Dataset, Buckets | None]:
    """Return ``store`` with its bucket layout, if any. Raise on any other subfolder under a year."""
    buckets = Buckets.found_in(store) if store.partitions() else new_buckets
    if buckets:
        return buckets.below(store), buckets
    store.require_no_deeper_folders()
    return store, None


def _source_file_path() -> Column:
    return F.col("_metadata.file_path").alias("_file")


def _count_rows_per_file(stored: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped_by_file = stored.select(*cols(by), _source_file_path()).groupBy(
        *cols([*by, "_file"])
    )
    return grouped_by_file.agg(F.count("*").alias("rows"))


def _partition_stats(files: DataFrame, by: Sequence[str], suffix: str) -> DataFrame:
    return files.groupBy(*cols(by)).agg(
        F.sum("rows").alias(f"rows_{suffix}"),
        F.count("*").alias(f"files_{suffix}"),
        F.max("rows").alias("largest"),
    )


def _verify_fingerprints(
    expected: DataFrame, stored: DataFrame, by: Sequence[str]
) -> None:
    """Raise unless ``stored`` has the ``expected`` fingerprints."""
    comparison_df = compare_fingerprints(
        expected, compute_fingerprints(stored, *by), *by
    )
    mismatches = comparison_df.filter(F.col("action") != "kept").take(5)
    if mismatches:
        raise VerificationError(
            f"stored rows differ from the expected ones: {mismatches}"
        )
