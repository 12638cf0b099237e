from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tableprep.badges import BADGES, live
from tableprep.plans.maintenance import compact
from tableprep.plans.revising import NO_BACKLOG, Backlog
from tableprep.sources import filesystem
from tableprep.sources.buckets import Buckets
from tableprep.sources.landing import land_lines
from tableprep.sources.parquet import Dataset
from tableprep.sources.revisions import RevisionStore
from tableprep.sources.xml import XmlDump
from tableprep.streaming import feed as jobs
from tableprep.streaming.ingest import LineIngest
from tableprep.streaming.runtime import Schedule
from tests.support import (
    FEED_SCHEMA,
    SimulatedCrash,
    parse_timestamp,
    award,
    to_multiset,
    get_data_file_mtimes,
    element,
    collect_rows,
    crash_after,
    table,
    write_files,
)

RECEIVED_TIMESTAMP = parse_timestamp("2025-01-02")


@pytest.fixture
def feed(spark, tmp_path) -> jobs.Feed:
    return jobs.Feed(spark, str(tmp_path / "inbox"), BADGES)


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    """Return a stream config that processes one file per micro-batch."""
    return Schedule(str(tmp_path / "progress"), max_batch_bytes=1, state_partitions=2)


def append_to_feed(feed: jobs.Feed, *messages: tuple[int, tuple]) -> None:
    df = table(
        feed.spark, [(n, RECEIVED_TIMESTAMP, *row) for n, row in messages], FEED_SCHEMA
    )
    df.coalesce(1).write.mode("append").parquet(feed.path)


def test_append_deduplicates_messages_regardless_of_lateness(
    spark, feed, schedule, tmp_path
):
    store_path = str(tmp_path / "store")
    original_conf = spark.conf.getAll
    append_to_feed(feed, (1, award(date="2099-01-01")), (1, award(date="2099-01-01")))
    append_to_feed(feed, (2, award(date=None)))
    jobs.append_messages(feed, store_path, schedule).awaitTermination()
    append_to_feed(feed, (1, award(date="2099-01-01")), (3, award(date="1970-01-01")))
    jobs.append_messages(feed, store_path, schedule).awaitTermination()

    result_df = (
        jobs.get_append_store(feed, store_path)
        .read()
        .select("message_id", "badge_year")
    )
    assert to_multiset(result_df) == to_multiset([(1, 2099), (2, None), (3, 1970)])
    assert spark.conf.getAll == original_conf


def test_partial_append_recovers_and_store_can_be_compacted(
    spark, feed, schedule, tmp_path, monkeypatch
):
    path, append = tmp_path / "store", Dataset.append
    store = jobs.get_append_store(feed, str(path))
    append_to_feed(feed, *[(n, award(n)) for n in range(40)])

    def crash_after_partial_append(dataset: Dataset, df) -> None:
        append(dataset, df.filter("message_id < 20"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Dataset, "append", crash_after_partial_append)
        jobs.append_messages(feed, store.path, schedule).awaitTermination()
    # A crashed job also leaves behind uncommitted files from completed tasks.
    uncommitted_dir = (
        path / "_temporary/0/task_202501010000000000_0001_m_000000/badge_year=2020"
    )
    write_files(
        uncommitted_dir,
        {
            "part-0.parquet": (
                path / next(iter(get_data_file_mtimes(path)))
            ).read_bytes()
        },
    )
    append_to_feed(feed, (40, award(40)))
    jobs.append_messages(feed, store.path, schedule).awaitTermination()

    assert len(get_data_file_mtimes(path)) == 3
    compact(store)
    assert len(get_data_file_mtimes(path)) == 1
    assert sorted(collect_rows(store.read(), "message_id")) == [(n,) for n in range(41)]


def test_burst_update_rewrites_only_affected_user_buckets(
    spark, feed, schedule, tmp_path
):
    bursts = live.BurstTracker(spark, str(tmp_path / "bursts"), buckets=Buckets(10))
    append_to_feed(feed, *[(n, award(user=n // 2)) for n in range(100)])
    bursts.maintain(feed, schedule).awaitTermination()
    mtimes_before = get_data_file_mtimes(tmp_path / "bursts")
    append_to_feed(feed, (100, award(user=25)))
    bursts.maintain(feed, schedule).awaitTermination()
    assert (
        len(mtimes_before),
        len(mtimes_before.items() & get_data_file_mtimes(tmp_path / "bursts").items()),
    ) == (5, 4)
    assert collect_rows(bursts.read(), "user_id", "n") == [(25, 3)]


def test_file_names_are_preserved_in_store_and_quarantine(spark, schedule, tmp_path):
    # Synthetic lines, one of which is truncated.
    rows = [(1, "dump 1 é.xml", element(1)), (2, "dump 1 é.xml", "<row Id=")]
    lines_df = table(spark, rows, "line_id bigint, file_name string, line_text string")
    ingest = LineIngest(spark, str(tmp_path / "store"), str(tmp_path / "held"), BADGES)
    ingest.start(
        land_lines(lines_df, str(tmp_path / "inbox")), schedule
    ).awaitTermination()
    assert collect_rows(ingest.store.read(), "file", "id") == [("dump 1 é.xml", 1)]
    assert collect_rows(ingest.quarantine.read(), "file", "corrupt_text") == [
        rows[1][1:]
    ]


@pytest.mark.parametrize(
    ("owner", "method", "call", "backlog"),
    [
        pytest.param(Dataset, "rewrite", 2, NO_BACKLOG, id="after applying"),
        pytest.param(filesystem, "write_text", 5, NO_BACKLOG, id="after staging"),
        pytest.param(Dataset, "empty_partition", 1, NO_BACKLOG, id="while installing"),
        pytest.param(RevisionStore, "append", 2, Backlog(), id="after appending"),
    ],
)
def test_upsert_is_idempotent_on_replay(
    spark, feed, schedule, tmp_path, monkeypatch, owner, method, call, backlog
):
    paths = str(tmp_path / "current"), str(tmp_path / "aside")
    append_to_feed(feed, (5, award(1, date="2019-01-01")), (2, award(2)))
    append_to_feed(
        feed,
        (6, award(1, name=None)),
        (1, award(2, name="Stale")),
        (3, award(None)),
        (2, award(2)),
    )
    crash_after(monkeypatch, owner, method, call)
    with pytest.raises(StreamingQueryException):
        jobs.maintain_current_table(feed, *paths, schedule, backlog).awaitTermination()
    jobs.maintain_current_table(feed, *paths, schedule, backlog).awaitTermination()

    current_df = jobs.current_table(spark, paths[0], BADGES).read()
    assert to_multiset(
        current_df.select("id", "name", "badge_year", "message_id", "messages")
    ) == to_multiset([(1, None, 2020, 6, 2), (2, "teacher", 2020, 2, 2)])
    assert collect_rows(spark.read.parquet(paths[1]), "message_id") == [(3,)]


def test_late_messages_update_daily_aggregates_exactly_once(
    spark, feed, schedule, tmp_path, monkeypatch
):
    path = str(tmp_path / "days")
    append_to_feed(
        feed,
        (1, award(date="2025-01-01")),
        (2, award(date="2099-01-01", badge_class=None)),
    )
    append_to_feed(
        feed,
        (3, award(date="2024-12-31 23:59:59.999")),
        (4, award(date="2025-01-01 05:00")),
    )
    crash_after(monkeypatch, Dataset, "rewrite", 2)
    with pytest.raises(StreamingQueryException):
        live.maintain_daily_awards(feed, path, schedule).awaitTermination()
    append_to_feed(feed, (1, award(date="2025-01-01")), (5, award(date=None)))
    live.maintain_daily_awards(feed, path, schedule).awaitTermination()

    daily_rows = collect_rows(
        live.get_daily_awards_table(spark, path).read().drop("badge_year")
    )
    assert {(str(day), *rest) for day, *rest in daily_rows} == {
        ("2024-12-31", 3, 1, 1),
        ("2025-01-01", 3, 2, 0),
        ("2099-01-01", None, 1, 0),
    }


def test_late_message_merges_bursts_across_year_boundary(
    spark, feed, schedule, tmp_path
):
    start = parse_timestamp("2024-12-31 23:00")

    def make_award(minutes: int, micros: int = 0, user: int = 1) -> tuple:
        return award(
            user=user,
            date=start + timedelta(minutes=minutes, microseconds=micros),
            badge_class=1,
        )

    bursts = live.BurstTracker(spark, str(tmp_path / "bursts"))
    append_to_feed(
        feed,
        (1, make_award(0)),
        (2, make_award(30)),
        (3, make_award(90)),
        (4, make_award(90)),
        (5, make_award(120, 1)),
    )
    bursts.maintain(feed, schedule).awaitTermination()
    assert bursts.read().isEmpty()
    append_to_feed(
        feed,
        (6, make_award(60)),
        (7, make_award(60, user=2)),
        (8, make_award(60, user=-1)),
    )
    bursts.maintain(feed, schedule).awaitTermination()
    assert collect_rows(bursts.read()) == [
        (1, start, start + timedelta(minutes=90), 5, 5)
    ]


def test_ingest_writes_no_duplicates_after_crash_between_sinks(
    spark, schedule, tmp_path, monkeypatch
):
    # Synthetic lines, one of which is truncated.
    files = {
        "a": f"<badges>\n{element(1)}\n<row Id=\n",
        "b": f"{element(2)}\n{element(2)}\n",
    }
    dump = XmlDump(write_files(tmp_path / "inbox", files), "lines")
    ingest = LineIngest(spark, str(tmp_path / "store"), str(tmp_path / "held"), BADGES)
    crash_after(monkeypatch, Dataset, "overwrite_partitions", 5)
    with pytest.raises(StreamingQueryException):
        ingest.start(dump, schedule).awaitTermination()
    ingest.start(dump, schedule).awaitTermination()

    assert {file[-1]: counts for file, *counts in collect_rows(ingest.account())} == {
        "a": [3, 1, 1, 1, 1],
        "b": [2, 0, 0, 2, 1],
    }
    assert collect_rows(ingest.quarantine.read(), "corrupt_text") == [("<row Id=",)]
