from math import ceil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableprep.badges import BADGES
from tableprep.plans import maintenance
from tableprep.plans.publish import store_by_year, yearly_store
from tableprep.plans.report import VerificationError
from tableprep.plans.selective import publish_deduplicated
from tableprep.queries.publishing import compact_store
from tableprep.sources.buckets import Buckets
from tableprep.sources.parquet import Dataset, UnsafeDestinationError, write_parquet
from tableprep.sources.tables import read_table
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
    table,
)


def award_in_year(year: int | None, id: int | None = 1, **overrides) -> tuple:
    return award(id, date=year and f"{year}-06-01", **overrides)


def messages(spark, *entries: tuple[int, tuple]):
    return table(
        spark,
        [
            (message_id, parse_timestamp("2025-01-01"), *row)
            for message_id, row in entries
        ],
        FEED_SCHEMA,
    )


def filter_files_by_year(file_mtimes: dict[str, int], year: int) -> dict[str, int]:
    return {
        name: mtime
        for name, mtime in file_mtimes.items()
        if name.startswith(f"badge_year={year}/")
    }


def stop_once_the_old_files_are_gone(store: Dataset, *_args) -> None:
    for year in store.partitions():
        store.empty_partition(year)
    raise SimulatedCrash


OLD_ROWS = [
    award_in_year(2018),
    award_in_year(2019),
    award_in_year(2020, 1, user=None),
    award_in_year(None),
]
NEW_ROWS = [
    award_in_year(2019, name=" TEACHER"),
    award_in_year(2020, None, user=1),
    award_in_year(2021),
]


def test_refresh_rewrites_only_changed_year_partitions(spark, tmp_path):
    store = store_by_year(raw(spark, OLD_ROWS), str(tmp_path), BADGES)
    mtimes_before = get_data_file_mtimes(tmp_path)
    report = maintenance.refresh(raw(spark, NEW_ROWS), store.path, BADGES)

    assert dict(collect_rows(report["years"], "badge_year", "action")) == {
        None: "removed",
        2018: "removed",
        2019: "kept",
        2020: "replaced",
        2021: "added",
    }
    assert to_multiset(store.read()) == to_multiset(create_cleaned_df(spark, NEW_ROWS))
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert filter_files_by_year(mtimes_after, 2019) == filter_files_by_year(
        mtimes_before, 2019
    )
    assert [
        pq.read_metadata(tmp_path / name).num_rows
        for name in filter_files_by_year(mtimes_after, 2018)
    ] == [0]
    rerun_report = maintenance.refresh(raw(spark, NEW_ROWS), store.path, BADGES)
    assert set(collect_rows(rerun_report["years"], "action")) == {("kept",)}


def test_interrupted_refresh_completes_on_retry(spark, tmp_path, monkeypatch):
    store = store_by_year(raw(spark, OLD_ROWS), str(tmp_path), BADGES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Dataset, "empty_partition", stop)
        maintenance.refresh(raw(spark, NEW_ROWS), store.path, BADGES)
    maintenance.refresh(raw(spark, NEW_ROWS), store.path, BADGES)
    assert to_multiset(store.read()) == to_multiset(create_cleaned_df(spark, NEW_ROWS))


def test_read_years_prunes_other_partitions(spark, tmp_path):
    store = store_by_year(raw(spark, OLD_ROWS), str(tmp_path), BADGES)
    for name in filter_files_by_year(get_data_file_mtimes(tmp_path), 2018):
        (tmp_path / name).write_text("made-up damage: this is no Parquet")
    years_df = maintenance.read_years(store, 2019, 2020).select("badge_year")
    assert to_multiset(years_df) == to_multiset([(2019,), (2020,)])
    assert maintenance.read_years(store, 1990, 1991).isEmpty()


STORED_ROWS = [
    award_in_year(2018, 1),
    award_in_year(2019, 1),
    award_in_year(2019, None),
    award_in_year(2020, 2),
    award_in_year(2020, 2),
]
FEED = [
    (7, award_in_year(2021, 1)),
    (5, award_in_year(2017, 1)),
    (7, award_in_year(2021, 1)),
    (8, award_in_year(None, 3)),
]
EXPECTED_MERGED_ROWS = [
    (1, 2021, 7),
    (None, 2019, None),
    (2, 2020, None),
    (2, 2020, None),
    (3, None, 8),
]


@pytest.mark.usefixtures("no_broadcasts")
def test_merge_moves_rows_across_partitions_and_ignores_stale_messages(spark, tmp_path):
    store = store_by_year(raw(spark, STORED_ROWS), str(tmp_path), BADGES)
    mtimes_before = get_data_file_mtimes(tmp_path)
    for feed in ([*FEED, (9, award_in_year(2020, None))], FEED, FEED[1:2]):
        report = maintenance.merge(messages(spark, *feed), store.path, BADGES)
        assert to_multiset(
            report["stored"].select("id", "badge_year", "message_id")
        ) == to_multiset(EXPECTED_MERGED_ROWS)
        assert report["keyless"].count() == (len(feed) == 5)
    assert filter_files_by_year(
        get_data_file_mtimes(tmp_path), 2020
    ) == filter_files_by_year(mtimes_before, 2020)
    assert not list(tmp_path.glob("_pending/*"))


def test_merge_recovers_from_crash_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    store = store_by_year(raw(spark, STORED_ROWS[:3]), str(tmp_path), BADGES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Dataset, "_overwrite_partitions", stop_once_the_old_files_are_gone
        )
        maintenance.merge(messages(spark, *FEED), store.path, BADGES)
    assert store.read().isEmpty()
    for _ in range(2):
        merged_df = maintenance.merge(messages(spark, *FEED), store.path, BADGES)[
            "stored"
        ]
        assert to_multiset(
            merged_df.select("id", "badge_year", "message_id")
        ) == to_multiset([*EXPECTED_MERGED_ROWS[:2], EXPECTED_MERGED_ROWS[4]])


def test_single_row_merge_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    rows = [award_in_year(2020, id) for id in range(100)]
    store = maintenance.write_bucketed_store(
        raw(spark, rows), str(tmp_path), BADGES, Buckets(10, 8)
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    (other_bucket_file,) = [tmp_path / name for name in mtimes_before if "=7/" in name]
    original_bytes = other_bucket_file.read_bytes()
    other_bucket_file.write_bytes(bytes(len(original_bytes)))
    mtimes_before = get_data_file_mtimes(tmp_path)

    maintenance.merge(
        messages(spark, (1, award_in_year(2020, 42, name="New"))), store.path, BADGES
    )
    unchanged_files = mtimes_before.items() & get_data_file_mtimes(tmp_path).items()
    assert (len(mtimes_before), len(unchanged_files)) == (8, 7)
    other_bucket_file.write_bytes(original_bytes)
    year_update_df = messages(spark, (2, award_in_year(2021, 85)))
    merged_df = maintenance.merge(year_update_df, store.path, BADGES)["stored"]
    updated_df = merged_df.filter("message_id IS NOT NULL").select(
        "id", "name", "badge_year"
    )
    assert set(collect_rows(updated_df)) == {(42, "new", 2020), (85, "teacher", 2021)}
    assert merged_df.count() == 100 and merged_df.columns == [
        *BADGES.clean_columns,
        "message_id",
    ]


def test_refresh_rewrites_only_changed_buckets(spark, tmp_path):
    old_rows = [
        *(award_in_year(2020, id) for id in range(40)),
        award_in_year(2018, 1),
        award_in_year(None, None),
    ]
    new_rows = [
        *old_rows[:30],
        award_in_year(2020, 55),
        award_in_year(2021, -11),
        old_rows[-1],
    ]
    store = maintenance.write_bucketed_store(
        raw(spark, old_rows), str(tmp_path), BADGES, Buckets(10, 8)
    )
    maintenance.merge(
        messages(spark, (1, award_in_year(2020, 12, name="Fed"))), store.path, BADGES
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    report = maintenance.refresh(raw(spark, new_rows), store.path, BADGES)

    assert set(collect_rows(report["folders"])) == {
        (None, None, "kept", 1, 1),
        (2018, 0, "removed", 1, 0),
        (2020, 0, "kept", 10, 10),
        (2020, 1, "replaced", 10, 10),
        (2020, 2, "kept", 10, 10),
        (2020, 3, "removed", 10, 0),
        (2020, 5, "added", 0, 1),
        (2021, 7, "added", 0, 1),
    }
    assert set(collect_rows(report["years"])) == {
        (None, "kept", 1, 1),
        (2018, "removed", 1, 0),
        (2020, "replaced", 40, 31),
        (2021, "added", 0, 1),
    }
    assert len(mtimes_before.items() & get_data_file_mtimes(tmp_path).items()) == 3
    assert to_multiset(store.read().select(*BADGES.clean_columns)) == to_multiset(
        create_cleaned_df(spark, new_rows)
    )
    merge_report = maintenance.merge(
        messages(spark, (2, award_in_year(2022, 55))), store.path, BADGES
    )
    assert collect_rows(
        merge_report["stored"].filter("id = 55"), "badge_year", "message_id"
    ) == [(2022, 2)]


def test_compaction_preserves_buckets(spark, tmp_path):
    buckets = Buckets(10, 8)
    initial_rows = [award_in_year(2020, id) for id in (1, 11, None)]
    store = maintenance.write_bucketed_store(
        raw(spark, initial_rows), str(tmp_path), BADGES, buckets
    )
    for _ in range(2):
        new_rows = [award_in_year(2020, id) for id in (12, 13, None)]
        store.append(buckets.assign(create_cleaned_df(spark, new_rows), "id"))
    rows_before = to_multiset(store.read())
    mtimes_before = get_data_file_mtimes(tmp_path)
    report = maintenance.compact(Dataset.found_at(spark, store.path, [BADGES.year]), 3)

    assert set(collect_rows(report["partitions"])) == {
        (2020, None, 3, 3, 3, 1),
        (2020, 0, 1, 1, 1, 1),
        (2020, 1, 5, 5, 3, 2),
    }
    assert to_multiset(store.read()) == rows_before
    assert len(mtimes_before.items() & get_data_file_mtimes(tmp_path).items()) == 1


def test_refresh_and_compaction_reject_unexpected_partition_columns(spark, tmp_path):
    path = write_parquet(
        create_cleaned_df(spark, OLD_ROWS), str(tmp_path), [BADGES.year, "badge_class"]
    ).path
    with pytest.raises(UnsafeDestinationError, match="folders of its own"):
        maintenance.refresh(raw(spark, NEW_ROWS), path, BADGES)
    with pytest.raises(UnsafeDestinationError, match="folders of its own"):
        maintenance.compact(Dataset.found_at(spark, path, [BADGES.year]))


def test_merge_creates_store_if_missing(spark, tmp_path):
    path = str(tmp_path / "store")
    maintenance.merge(messages(spark, *FEED), path, BADGES)
    stored_df = spark.read.parquet(path)
    assert to_multiset(
        stored_df.select("id", "badge_year", "message_id")
    ) == to_multiset([EXPECTED_MERGED_ROWS[0], EXPECTED_MERGED_ROWS[4]])
    assert dict(stored_df.dtypes)["date"] == "timestamp_ntz"


def test_merge_rejects_rewrite_that_would_drop_a_column(spark, tmp_path):
    publish_deduplicated(raw(spark, STORED_ROWS), str(tmp_path), BADGES)
    with pytest.raises(UnsafeDestinationError, match="copies"):
        maintenance.merge(messages(spark, *FEED), str(tmp_path), BADGES)


@pytest.fixture
def fragmented(spark, tmp_path) -> Dataset:
    store = yearly_store(spark, str(tmp_path), BADGES)
    store.append(create_cleaned_df(spark, [award_in_year(2018)] * 3))
    for size in (7, 8, 9, 1, 12):
        store.append(
            create_cleaned_df(
                spark,
                [award_in_year(2020)] * size
                + [award_in_year(None, size), award_in_year(2019, size)],
            )
        )
    return store


@pytest.mark.usefixtures("no_broadcasts")
def test_compaction_preserves_rows_and_minimizes_file_count(fragmented, tmp_path):
    rows_before = to_multiset(fragmented.read())
    mtimes_before = get_data_file_mtimes(tmp_path)
    report = maintenance.compact(fragmented, max_file_rows=10)

    assert to_multiset(fragmented.read()) == rows_before
    assert set(collect_rows(report["partitions"])) == {
        (None, 5, 5, 5, 1),
        (2018, 3, 3, 1, 1),
        (2019, 5, 5, 5, 1),
        (2020, 37, 37, 5, 4),
    }
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert len(mtimes_after) == 7
    assert (
        max(pq.read_metadata(tmp_path / name).num_rows for name in mtimes_after) == 10
    )
    assert filter_files_by_year(mtimes_after, 2018) == filter_files_by_year(
        mtimes_before, 2018
    )


def test_compaction_keeps_original_files_when_verification_fails(
    fragmented, tmp_path, monkeypatch
):
    mtimes_before = get_data_file_mtimes(tmp_path)
    original_lookup = maintenance.lookup
    monkeypatch.setattr(
        maintenance,
        "lookup",
        lambda *args: original_lookup(*args).withColumn("id", F.col("id") + 1),
    )
    with pytest.raises(VerificationError):
        maintenance.compact(fragmented)
    fragmented.recover()
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_compaction_recovers_without_data_loss(fragmented, monkeypatch):
    rows_before = to_multiset(fragmented.read())
    original_overwrite = Dataset._overwrite_partitions

    def crash_after_emptying_partition(store: Dataset, *_args) -> None:
        store.empty_partition(2020)
        raise SimulatedCrash

    monkeypatch.setattr(
        Dataset, "_overwrite_partitions", crash_after_emptying_partition
    )
    with pytest.raises(SimulatedCrash):
        maintenance.compact(fragmented)
    monkeypatch.setattr(Dataset, "_overwrite_partitions", original_overwrite)
    maintenance.compact(fragmented)
    assert to_multiset(fragmented.read()) == rows_before


def test_compacting_sample_feed_accounts_for_every_message(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    names_by_year: dict[int | None, list] = {}
    for date, name in collect_rows(
        read_table(spark, data_dir, "badge_feed"), "_date", "_name"
    ):
        names_by_year.setdefault(date and date.year, []).append(
            name and name.strip(" ").lower()
        )
    assert to_multiset(
        compact_store(spark, data_dir).drop("files_before")
    ) == to_multiset(
        (
            year,
            len(names),
            len(names),
            len(set(names) - {None}),
            ceil(len(names) / 500_000),
        )
        for year, names in names_by_year.items()
    )
