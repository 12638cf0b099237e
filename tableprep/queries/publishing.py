"""Queries that publish the cleaned table, read it back and update a store between dumps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.badges import BADGES, spec
from tableprep.functions.columns import total
from tableprep.functions.convert import get_type_name
from tableprep.functions.text import normalized
from tableprep.operators import comparing, discovery, profiling
from tableprep.operators.cleaning import clean
from tableprep.plans import maintenance, publish, selective
from tableprep.plans.history import History
from tableprep.plans.revising import CorrectedStore
from tableprep.queries.inputs import awards, earlier_badges, raw_badges
from tableprep.sources.buckets import Buckets
from tableprep.sources.parquet import Dataset, read_parquet, write_parquet
from tableprep.sources.scratch import materialize, new_scratch_path
from tableprep.sources.tables import read_table

EARLIER_DUMP_TAKEN = datetime(2023, 4, 1)
DUMP_TAKEN = datetime(2025, 1, 1)


def parquet_write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table partitioned by year and read it back in full."""
    return _stored(raw_badges(spark, data_dir)).read()


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table partitioned by year and count the rows in each partition."""
    return profiling.value_counts(
        _stored(raw_badges(spark, data_dir)).read(), BADGES.year
    )


def stored_year_scan(
    spark: SparkSession, data_dir: str, first: int = 2020, last: int = 2022
) -> DataFrame:
    """Write the cleaned table partitioned by year and read back a range of years."""
    return maintenance.read_years(_stored(raw_badges(spark, data_dir)), first, last)


def export_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table unpartitioned, read it back with schema inference and profile it."""
    stored = read_parquet(
        spark, write_parquet(awards(spark, data_dir), _new_store_path(spark)).path
    )
    types = [
        item
        for field in stored.schema
        for item in (field.name, get_type_name(field.dataType))
    ]
    return discovery.profile_columns(stored).select(
        "column_name",
        F.create_map(*map(F.lit, types))[F.col("column_name")].alias("stored_type"),
        F.col("total_rows").alias("stored_rows"),
        "null_count",
        "distinct_values",
    )


def export_multi_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table partitioned by year and class and summarize each stored partition."""
    partition_columns = [BADGES.year, spec.CLASS.name]
    stored = write_parquet(
        awards(spark, data_dir), _new_store_path(spark), partition_columns
    ).read()
    return stored.groupBy(*partition_columns).agg(
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("users"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def verify_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify an export of the previous dump against the current dump to show that it is stale."""
    stale_store = _stored(earlier_badges(spark, data_dir))
    return publish.verify(stale_store, awards(spark, data_dir))["verification"]


def republish_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the previous dump's store with the current dump and compare counts per year."""
    store = _stored(earlier_badges(spark, data_dir))
    before = materialize(
        store.read().groupBy(BADGES.year).agg(F.count("*").alias("rows_before"))
    )
    publish.store_by_year(raw_badges(spark, data_dir), store.path, BADGES)
    after = (
        store.read()
        .groupBy(BADGES.year)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("name").alias("names_after"),
        )
    )
    return _join_yearly_counts(
        before, after, "rows_before", "rows_after", "names_after"
    )


def quarantine_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid rows, quarantine invalid rows, and count both by violation reasons and year."""
    raw = raw_badges(spark, data_dir)
    quarantine_path = new_scratch_path(spark, "quarantine")
    report = selective.publish_valid_rows(
        raw, _new_store_path(spark), quarantine_path, BADGES, spec.BLOCKING_RULES
    )
    return report["account"]


def dedupe_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, publish the most complete row for each, and return the stored rows."""
    raw = raw_badges(spark, data_dir)
    return selective.publish_deduplicated(raw, _new_store_path(spark), BADGES)["stored"]


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish over the previous dump if the quality gate passes, and return per-rule results."""
    previous = earlier_badges(spark, data_dir)
    raw = raw_badges(spark, data_dir)
    report = selective.publish_with_quality_gate(
        raw, previous, _stored(previous).path, BADGES
    )
    outcome = report["outcome"].first()
    return report["verdict"].select(
        "rule",
        "prev_violations",
        "new_violations",
        "passed",
        F.lit(outcome.published).alias("published"),
        F.lit(outcome.stored_rows).cast("bigint").alias("stored_rows"),
    )


def refresh_changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the previous dump's store from the current dump and report the action per year."""
    store = _stored(earlier_badges(spark, data_dir))
    return maintenance.refresh(raw_badges(spark, data_dir), store.path, BADGES)["years"]


def refresh_changed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a bucketed upsert store from the current dump and report the action per bucket."""
    previous = earlier_badges(spark, data_dir)
    buckets = Buckets()
    path = maintenance.write_bucketed_store(
        previous, _new_store_path(spark), BADGES, buckets
    ).path
    report = maintenance.refresh(
        raw_badges(spark, data_dir), path, BADGES, new_buckets=buckets
    )
    return report["folders"].withColumnRenamed(buckets.column, "bucket")


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's messages into a store built from the dump and return the merged rows."""
    store = maintenance.write_bucketed_store(
        raw_badges(spark, data_dir), _new_store_path(spark), BADGES
    )
    messages = read_table(spark, data_dir, "badge_feed")
    return maintenance.merge(messages, store.path, BADGES)["stored"]


def append_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed in quarterly batches without rewriting files and return the current rows."""
    store = CorrectedStore(spark, _stored(raw_badges(spark, data_dir)).path, BADGES)
    feed = read_table(spark, data_dir, "badge_feed")
    for quarter in (1, 2, 3, 4):
        store.add(feed.filter(F.quarter("received_at") == quarter))
    return store.read()


def award_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the full version history of every award from both dumps and the feed."""
    return _build_full_history(spark, data_dir).read()


def versions_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed message to its award's versions as of just before the message arrived."""
    key = F.col(BADGES.key.raw).alias(BADGES.key.name)
    messages = read_table(spark, data_dir, "badge_feed").select(
        "message_id", key, "received_at"
    )
    messages = materialize(messages.dropna(subset=BADGES.key.name).distinct())
    history = _build_full_history(spark, data_dir)
    versions = history.versions_at(
        messages, BADGES.key.name, "received_at", just_before=True
    )
    return versions.drop("received_at")


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed in quarterly batches, compact the store and return metrics per year."""
    feed = read_table(spark, data_dir, "badge_feed")
    store = publish.yearly_store(spark, _new_store_path(spark), BADGES)
    for quarter in (1, 2, 3, 4):
        store.append(clean(feed.filter(F.quarter("received_at") == quarter), BADGES))
    partition_stats = maintenance.compact(store)["partitions"]
    name_counts = (
        store.read()
        .groupBy(BADGES.year)
        .agg(F.count_distinct("name").alias("names_after"))
    )
    metrics = (
        "rows_before",
        "rows_after",
        "names_after",
        "files_before",
        "files_after",
    )
    return _join_yearly_counts(partition_stats, name_counts, *metrics)


def dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids added, removed or changed between the previous and current dumps."""
    previous = earlier_badges(spark, data_dir)
    current = raw_badges(spark, data_dir)
    return comparing.diff(previous, current, spec.ID.raw).withColumnRenamed("key", "id")


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in name, class, tag flag and year between the two dumps."""
    columns = {
        "name": normalized(F.col(spec.NAME.raw)),
        "class": F.col(spec.CLASS.raw),
        "tag_based": F.col(spec.TAG_BASED.raw),
        "year": F.year(spec.DATE.raw),
    }
    return comparing.measure_drift(
        earlier_badges(spark, data_dir), raw_badges(spark, data_dir), columns
    )


def _build_full_history(spark: SparkSession, data_dir: str) -> History:
    history = History(spark, _new_store_path(spark), BADGES)
    history.add_dump(earlier_badges(spark, data_dir), EARLIER_DUMP_TAKEN)
    history.add_dump(raw_badges(spark, data_dir), DUMP_TAKEN)
    history.add_feed(read_table(spark, data_dir, "badge_feed"), not_before=DUMP_TAKEN)
    return history


def _new_store_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "store")


def _stored(raw: DataFrame) -> Dataset:
    return publish.store_by_year(raw, _new_store_path(raw.sparkSession), BADGES)


def _join_yearly_counts(left: DataFrame, right: DataFrame, *metrics: str) -> DataFrame:
    """Merge two tables of counts by year, including the null year. Missing counts default to 0."""
    by_year = left.unionByName(right, allowMissingColumns=True).groupBy(BADGES.year)
    return by_year.agg(*[total(name).alias(name) for name in metrics])
