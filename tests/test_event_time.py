"""Tests for the event-time streaming jobs: correction pairing and inactivity alarms."""

import random
from datetime import timedelta

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from tableprep.badges import BADGES
from tableprep.queries import expected
from tableprep.sources.parquet import Dataset
from tableprep.streaming.corrections import OVERDUE, Corrections
from tableprep.streaming.feed import Feed
from tableprep.streaming.runtime import Schedule
from tableprep.streaming.silences import Silences
from tests.support import (
    FEED_SCHEMA,
    parse_timestamp,
    award,
    to_multiset,
    collect_rows,
    crash_after,
    table,
)

START = parse_timestamp("2025-01-01 00:00:00.000500")
TICK = timedelta(microseconds=1)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path / "inbox"), BADGES)


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"), state_partitions=2)


def day(offset):
    return START + timedelta(offset)


def deliver_and_run(job, config, *messages):
    """Append messages to the feed as two files, then run the job from its checkpoint to process them."""
    df = table(
        job.feed.spark, [(n, time, *row) for n, time, row in messages], FEED_SCHEMA
    )
    df.repartition(2).write.mode("append").parquet(job.feed.path)
    query = job.start(config)
    query.awaitTermination()
    return query


def run_batch_query(feed, query_name):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW badge_feed AS FROM '{feed.path}/*.parquet'")
        for view_name in ("badges", "badges_prev"):
            empty_query = "SELECT COLUMNS('^_') FROM badge_feed LIMIT 0"
            connection.execute(f"CREATE VIEW {view_name} AS {empty_query}")
        return connection.sql(expected.sql(query_name)).fetchall()


def test_pairs_corrections_incrementally_and_evicts_expired_state(
    feed, schedule, tmp_path
):
    job = Corrections(feed, str(tmp_path / "log"))
    late = award(2, date=day(-30) - TICK)
    on_time = award(1, date=day(-30))
    corrected = award(1, None, "teacher", day(-30))
    first_batch = [(10, day(0), on_time), (11, day(0), late), (12, day(0), award(None))]
    first_batch.append((21, day(30), award(3)))
    deliver_and_run(job, schedule, *first_batch)
    assert job.account(schedule).first() == (0, 2, 0, 3)

    # Message 22 is paired exactly at the lookback boundary; message 20 is paired retroactively with 21.
    deliver_and_run(
        job,
        schedule,
        (22, day(30), corrected),
        (20, day(30), award(3)),
        first_batch[0],
        first_batch[3],
    )
    query = deliver_and_run(
        job, schedule, (30, day(30) + TICK, late), (31, day(61), award(1, date=None))
    )
    assert collect_rows(job.held(schedule), "message_id") == [(31,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1

    deliver_and_run(job, schedule, first_batch[0])
    assert to_multiset(job.outcomes()) == to_multiset(
        [
            (11, 2, "too_late", None, None),
            (20, 3, "too_late", None, None),
            (21, 3, "paired", 20, ""),
            (22, 1, "paired", 10, "_userid,_name"),
            (30, 2, "too_late", None, None),
        ]
    )
    assert sorted(collect_rows(job.set_aside()))[:2] == [
        (11, day(0), *late),
        (20, day(30), *award(3)),
    ]
    assert collect_rows(job.set_aside(OVERDUE)) == [(10, day(0), *on_time)]
    assert job.account(schedule).first() == (2, 3, 1, 1)


def test_alarm_opens_on_event_time_timeout_and_closes_when_activity_resumes(
    feed, schedule, tmp_path
):
    job = Silences(feed, str(tmp_path / "log"))
    a = award(name=" A")
    b = award(name="b")
    null_name = award(name=None)
    deliver_and_run(
        job,
        schedule,
        (1, day(0), a),
        (2, day(0), a),
        (3, day(0), b),
        (4, day(7), null_name),
    )
    assert not collect_rows(job.alarms())
    deliver_and_run(
        job, schedule, (5, day(7), b), (1, day(0), a), (6, day(7) + TICK, null_name)
    )
    assert collect_rows(job.alarms()) == [("a", day(0), None, 2)]
    deliver_and_run(job, schedule, (7, day(20), a))
    assert sorted(collect_rows(job.alarms())) == [
        ("a", day(0), day(20), 2),
        ("b", day(7), None, 2),
    ]


@pytest.mark.parametrize(
    ("kind", "result", "query"),
    [
        (Corrections, Corrections.outcomes, "stream_pair_corrections"),
        (Silences, Silences.alarms, "stream_silence_alarms"),
    ],
)
def test_stream_matches_batch_after_crash_with_ties_across_micro_batches(
    feed, schedule, tmp_path, monkeypatch, kind, result, query
):
    rng = random.Random(5)
    job = kind(feed, str(tmp_path / "log"))
    timestamps = [
        day(n) + ticks * TICK for n in (0, 7, 14, 30, 37, 60, 91) for ticks in (0, 1)
    ]
    timestamps += [parse_timestamp("1960-01-01"), parse_timestamp("1960-01-20")]
    messages = [
        (
            n,
            rng.choice(timestamps),
            award(rng.choice([1, n % 90]), n % 2, f"{rng.randrange(60)}"),
        )
        for n in range(500)
    ]
    messages = sorted(messages + messages[::3], key=lambda message: message[1])
    deliver_and_run(job, schedule, *messages[:200])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        crash_after(patched, Dataset, "overwrite_partitions", 1)
        deliver_and_run(job, schedule, *messages[200:430])
    deliver_and_run(job, schedule, *messages[430:])
    assert to_multiset(result(job)) == to_multiset(run_batch_query(feed, query))
