import re

import pytest
from pyspark.sql import DataFrameWriter

from tableprep.badges import BADGES
from tableprep.plans.history import History
from tableprep.sources import filesystem
from tableprep.sources.settings import session_settings
from tests.support import (
    FEED_SCHEMA,
    SimulatedCrash,
    parse_timestamp,
    award,
    to_multiset,
    get_data_file_mtimes,
    plan_of,
    raw,
    stop,
    table,
)

FIRST = parse_timestamp("2023-04-01")
SECOND = parse_timestamp("2025-01-01")
EARLIER_SNAPSHOT = [
    award(1, name="a"),
    award(1, name=" A"),
    award(2, name="a"),
    award(3, name=None),
]
LATER_SNAPSHOT = [
    award(1, name="a"),
    award(1, name="b"),
    award(3, name=None),
    award(None),
]
# (message ID, arrival date, award ID, name). The message IDs span several blocks.
FEED = [
    (10, "2025-02-01", 1, "b"),
    (70_000, "2025-03-01", 1, "b"),
    (140_000, "2025-02-15", 1, "c"),
    (140_001, "2025-02-20", 1, "b"),
    (20, "2024-12-01", 2, "a"),
    (30, "2025-02-01", 3, None),
    (40, "2025-02-01", None, "x"),
]
EXPECTED_PERIODS = [
    (1, "a", FIRST, parse_timestamp("2025-02-01"), None),
    (1, "b", SECOND, parse_timestamp("2025-03-01"), None),
    (1, "c", parse_timestamp("2025-03-01"), parse_timestamp("2025-03-01"), 140_000),
    (1, "b", parse_timestamp("2025-03-01"), None, 140_001),
    (2, "a", FIRST, SECOND, None),
    (2, "a", SECOND, None, 20),
    (3, None, FIRST, None, None),
]


def messages(spark, rows):
    feed_rows = [
        (n, parse_timestamp(day), *award(id, name=name)) for n, day, id, name in rows
    ]
    return table(spark, feed_rows + feed_rows[:2], FEED_SCHEMA)


def collect_periods(history):
    return to_multiset(
        history.read().select("id", "name", "valid_from", "valid_to", "message_id")
    )


def scans_of_open_periods(rows):
    with session_settings(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return len(
            re.findall(r"PartitionFilters: \[[^]]*is_open#\d+ = 1", plan_of(rows))
        )


def test_builds_periods_from_snapshots_and_feed_idempotently(spark, tmp_path):
    history = History(spark, str(tmp_path), BADGES)
    history.add_dump(raw(spark, EARLIER_SNAPSHOT), FIRST)
    for _ in range(2):
        assert (
            history.add_dump(raw(spark, LATER_SNAPSHOT), SECOND)["keyless"].count() == 1
        )
    for _ in range(2):
        assert history.add_feed(messages(spark, FEED), SECOND)["keyless"].count() == 1
        assert collect_periods(history) == to_multiset(EXPECTED_PERIODS)

    def collect_names_as_of(day):
        return to_multiset(history.as_of(parse_timestamp(day)).select("id", "name"))

    assert not collect_names_as_of("2023-03-31")
    assert collect_names_as_of("2025-01-01") == to_multiset(
        [(1, "a"), (1, "b"), (2, "a"), (3, None)]
    )
    assert collect_names_as_of("2025-03-01") == to_multiset(
        [(1, "b"), (2, "a"), (3, None)]
    )
    with pytest.raises(ValueError, match="already goes beyond"):
        history.add_dump(raw(spark, LATER_SNAPSHOT), SECOND)


@pytest.fixture
def history(spark, tmp_path):
    history = History(spark, str(tmp_path), BADGES)
    history.add_dump(raw(spark, EARLIER_SNAPSHOT), FIRST)
    history.add_dump(raw(spark, LATER_SNAPSHOT), SECOND)
    return history


@pytest.mark.parametrize(
    "parts", [(FEED[:2], FEED[2:]), (FEED[3:], FEED[2:3], FEED[:2])]
)
def test_add_feed_is_append_only_for_any_batching_and_order(
    spark, tmp_path, history, parts
):
    for batch in parts:
        mtimes_before = get_data_file_mtimes(tmp_path)
        history.add_feed(messages(spark, batch), SECOND)
        assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert collect_periods(history) == to_multiset(EXPECTED_PERIODS)


def test_later_snapshot_finalizes_feed_periods_after_crash(
    spark, tmp_path, history, monkeypatch
):
    history.add_feed(messages(spark, FEED), SECOND)
    closed_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(tmp_path).items()
        if "is_open=0" in name
    }
    third = parse_timestamp("2026-01-01")
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(filesystem, "write_text", stop)
        history.add_dump(raw(spark, []), third)
    assert collect_periods(history) == to_multiset(EXPECTED_PERIODS)

    history.add_dump(raw(spark, [award(1, name="b"), award(3, name=None)]), third)
    history.add_feed(messages(spark, FEED), third)
    assert collect_periods(history) == to_multiset(
        [*EXPECTED_PERIODS[:5], (2, "a", SECOND, third, 20), EXPECTED_PERIODS[6]]
    )
    assert (
        closed_mtimes
        and closed_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )


def test_versions_at_accepts_arbitrary_key_and_time_columns(spark, history):
    history.add_feed(messages(spark, FEED), SECOND)
    lookups = [
        (1, parse_timestamp("2025-02-01")),
        (1, parse_timestamp("2025-03-01")),
        (2, parse_timestamp("2023-04-01")),
        (9, SECOND),
    ]
    lookups_df = table(spark, lookups, "name bigint, valid_to timestamp_ntz")

    def collect_versions(just_before):
        versions = history.versions_at(lookups_df, "name", "valid_to", just_before)
        return to_multiset(versions.select("name", "name_", "valid_from"))

    assert collect_versions(False) == to_multiset(
        [
            (1, "b", SECOND),
            (1, "b", parse_timestamp("2025-03-01")),
            (2, "a", FIRST),
            (9, None, None),
        ]
    )
    assert collect_versions(True) == to_multiset(
        [
            (1, "a", FIRST),
            (1, "b", SECOND),
            (1, "b", SECOND),
            (2, None, None),
            (9, None, None),
        ]
    )


def test_read_by_keys_does_not_rescan_open_periods(spark, history, no_broadcasts):
    history.add_feed(messages(spark, FEED), SECOND)
    filtered_df = history.read(
        table(spark, [(2,), (2,), (3,), (9,), (None,)], "id bigint")
    )
    assert scans_of_open_periods(filtered_df) == 0
    result = filtered_df.select("id", "name", "valid_from", "valid_to", "message_id")
    assert to_multiset(result) == to_multiset(EXPECTED_PERIODS[4:])


def test_versions_at_handles_nulls_duplicates_and_empty_input(
    spark, history, no_broadcasts
):
    history.add_feed(messages(spark, FEED), SECOND)
    lookups = [(3, SECOND), (3, SECOND), (None, SECOND), (1, None), (None, None)]
    lookups_df = table(spark, lookups, "id bigint, time timestamp_ntz")
    result = history.versions_at(lookups_df, "id", "time").select(
        "id", "name", "valid_from"
    )
    assert to_multiset(result) == {
        (3, None, FIRST): 2,
        (None, None, None): 2,
        (1, None, None): 1,
    }
    assert history.versions_at(lookups_df.limit(0), "id", "time").isEmpty()


@pytest.fixture
def written(history, monkeypatch):
    """Capture the DataFrames written to Parquet after `history` has loaded its two snapshots."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def test_add_dump_scans_open_periods_once(spark, history, written):
    history.add_dump(raw(spark, EARLIER_SNAPSHOT), parse_timestamp("2026-01-01"))
    assert sum(map(scans_of_open_periods, written)) == 1


def test_read_joins_messages_to_open_periods_in_one_scan(
    spark, tmp_path, no_broadcasts
):
    history = History(spark, str(tmp_path), BADGES)
    day = parse_timestamp("2025-02-01")
    null_award = award(-1, None, None, None, None, None)
    snapshot = [
        null_award,
        null_award,
        award(-1, name="a"),
        award(None),
        *map(award, range(3000)),
    ]
    history.add_dump(raw(spark, snapshot), FIRST)
    feed = [
        (1, day, *null_award),
        (1, day, *null_award),
        (2, day, *award(-2, name=None)),
    ]
    history.add_feed(table(spark, feed, FEED_SCHEMA), SECOND)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert scans_of_open_periods(history.read()) == 1
    affected = [
        (-1, None, FIRST, None, None),
        (-1, "a", FIRST, day, None),
        (-2, None, day, None, 2),
    ]
    unaffected = [(id, "teacher", FIRST, None, None) for id in range(3000)]
    assert collect_periods(history) == to_multiset(affected + unaffected)


def test_orders_messages_in_one_shuffle_without_key_skew(spark, history, written):
    history.add_feed(messages(spark, FEED), SECOND)
    assert collect_periods(history) == to_multiset(EXPECTED_PERIODS)
    (plan,) = (plan for plan in map(plan_of, written) if "Window" in plan)
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize("restatements", [0, 2000])
def test_key_skew_does_not_change_periods(spark, history, restatements):
    noop_updates = [(100 + 60 * n, "2025-01-15", 1, "b") for n in range(restatements)]
    messages_by_id = {message[0]: message for message in noop_updates + FEED}
    null_id_message = (None, "2025-02-01", 7, "x")
    history.add_feed(
        messages(spark, [*messages_by_id.values(), null_id_message]), SECOND
    )
    assert collect_periods(history) == to_multiset(EXPECTED_PERIODS)


def test_first_batch_skips_id_range_scan(spark, history, monkeypatch):
    batch_df = messages(spark, FEED)
    with monkeypatch.context() as patched:
        patched.setattr(type(batch_df), "first", stop)
        history.add_feed(batch_df, SECOND)
    assert collect_periods(history) == to_multiset(EXPECTED_PERIODS)


def test_empty_and_null_key_batches_leave_periods_unchanged(spark, history):
    for batch in ([], FEED[-1:], FEED, [], FEED):
        history.add_feed(messages(spark, batch), SECOND)
    assert collect_periods(history) == to_multiset(EXPECTED_PERIODS)
