import random
from pathlib import Path

import pytest

from tableprep import cli
from tableprep.badges import BADGES
from tableprep.plans import maintenance
from tableprep.plans.publish import store_by_year
from tableprep.plans.revising import Backlog, CorrectedStore
from tableprep.sources import filesystem
from tableprep.sources.buckets import Buckets
from tableprep.sources.parquet import Dataset, UnsafeDestinationError
from tableprep.streaming.feed import current_table
from tests.support import (
    FEED_SCHEMA,
    SimulatedCrash,
    parse_timestamp,
    award,
    to_multiset,
    create_cleaned_df,
    get_data_file_mtimes,
    raw,
    collect_rows,
    stop,
    crash_after,
    table,
)

RESULT_COLUMNS = ("id", "user_id", "badge_year", "message_id")


def make_record(id: int | None, user: int, year: int | None) -> tuple:
    return award(id, user, date=year and f"{year}-06-01")


def messages(spark, rows):
    """Build a DataFrame of feed messages from tuples in ``RESULT_COLUMNS`` order."""
    return table(
        spark,
        [(n, parse_timestamp("2025-01-01"), *make_record(*row)) for *row, n in rows],
        FEED_SCHEMA,
    )


def total_parquet_bytes(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def reference_upsert(base_rows: list[tuple], updates: list[tuple]) -> list[tuple]:
    latest = {
        row[0]: row
        for row in sorted(updates, key=lambda row: row[3])
        if row[0] is not None
    }
    return [
        *[(*row, None) for row in base_rows if row[0] not in latest],
        *latest.values(),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_upsert_result_is_independent_of_batch_order_and_compaction(spark, tmp_path):
    rng = random.Random(3)
    years = [None, 2019, 2020, 2021]
    base_rows = [
        (rng.choice([None, *range(30)]), 0, rng.choice(years)) for _ in range(60)
    ]
    feed = [
        (rng.choice([None, *range(15, 40)]), n, rng.choice(years), n) for n in range(80)
    ]
    raw_df = raw(spark, [make_record(*row) for row in base_rows])
    maintenance.write_bucketed_store(raw_df, str(tmp_path), BADGES, Buckets(10, 3))
    store = CorrectedStore(spark, str(tmp_path), BADGES)
    updates = []
    for should_compact in (True, False, True):
        batch = rng.choices(feed, k=30)
        report = store.add(messages(spark, batch))
        updates += batch
        assert to_multiset(report["keyless"].select(*RESULT_COLUMNS)) == to_multiset(
            r for r in batch if r[0] is None
        )
        assert to_multiset(store.read().select(*RESULT_COLUMNS)) == to_multiset(
            reference_upsert(base_rows, updates)
        )
        if should_compact:
            store.settle()
            compacted_df = spark.read.parquet(store.path)
            assert to_multiset(compacted_df.select(*RESULT_COLUMNS)) == to_multiset(
                reference_upsert(base_rows, updates)
            )


def test_sparse_updates_defer_base_rewrite_until_backlog_limit_is_exceeded(
    spark, tmp_path
):
    rng = random.Random(5)
    raw_df = raw(
        spark,
        [make_record(n, rng.getrandbits(60), 2017 + n % 4) for n in range(40_000)],
    )
    store = CorrectedStore(
        spark, store_by_year(raw_df, str(tmp_path), BADGES).path, BADGES
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    base_bytes = total_parquet_bytes(tmp_path)
    backlog = Backlog(0.1, min_bytes=0)

    store.add(
        messages(spark, [(n, 1, 2021, n) for n in range(0, 40_000, 401)]), backlog
    )
    assert (
        get_data_file_mtimes(tmp_path) == mtimes_before
        and total_parquet_bytes(tmp_path) - base_bytes < base_bytes / 50
    )

    large_batch = [
        (n, rng.getrandbits(60), 2022, 40_000 + n) for n in range(40_000, 48_000)
    ]
    store.add(messages(spark, large_batch), backlog)
    year_counts = dict(
        collect_rows(spark.read.parquet(store.path).groupBy("badge_year").count())
    )
    assert (year_counts[2021], year_counts[2022], sum(year_counts.values())) == (
        100,
        8_000,
        48_000,
    )


def test_changes_are_applied_exactly_once_across_crashes(spark, tmp_path, monkeypatch):
    current = current_table(spark, str(tmp_path), BADGES)
    updates_df = create_cleaned_df(spark, [make_record(1, 1, 2020)]).selectExpr(
        "*", "7L AS message_id", "1 AS messages"
    )
    updates_df = Buckets().assign(updates_df, "id")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "write_text", stop)
        current.revise(updates_df, "first")
    assert current.read().isEmpty()

    current.revise(updates_df, "second")
    with pytest.raises(UnsafeDestinationError, match="also has messages"):
        CorrectedStore(spark, str(tmp_path), BADGES).settle()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after(patch, Dataset, "_overwrite_partitions", 1)
        current.settle()
    for change_id in ("second", "first", "first"):
        current.revise(updates_df, change_id)
    assert collect_rows(current.read(), "id", "messages") == [(1, 2)]


def test_refresh_and_merge_are_rejected_until_deferred_changes_are_compacted(
    spark, tmp_path
):
    raw_df = raw(spark, [make_record(1, 1, 2019)])
    path = str(tmp_path / "store")
    batch_df = messages(spark, [(1, 2, 2020, 5)])
    inbox = str(tmp_path / "inbox")
    store_by_year(raw_df, path, BADGES)
    batch_df.write.parquet(inbox)

    def run_cli(*argv: str) -> None:
        args = cli.build_parser().parse_args(argv)
        args.run(spark, args)

    run_cli("merge", inbox, path, "--defer")
    with pytest.raises(UnsafeDestinationError, match="settle"):
        maintenance.refresh(raw_df, path, BADGES)
    with pytest.raises(UnsafeDestinationError, match="settle"):
        maintenance.merge(batch_df, path, BADGES)
    run_cli("settle", "merged", path)
    CorrectedStore(spark, path, BADGES).add(batch_df.limit(0))
    merged_df = maintenance.merge(batch_df.limit(0), path, BADGES)["stored"]
    assert collect_rows(merged_df, *RESULT_COLUMNS) == [(1, 2, 2020, 5)]


def test_republish_discards_deferred_changes(spark, tmp_path):
    store = CorrectedStore(spark, str(tmp_path / "store"), BADGES)
    assert store.read().isEmpty()
    store.add(messages(spark, [(1, 2, 2020, 5)]))
    store_by_year(raw(spark, [make_record(1, 1, 2019)]), store.path, BADGES)
    assert collect_rows(store.read(), *RESULT_COLUMNS) == [(1, 1, 2019, None)]
