import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tableprep.operators.intervals import point_in_time_join, preceding_within
from tableprep.sources.scratch import materialize
from tableprep.sources.settings import session_settings
from tests.support import parse_timestamp, to_multiset, plan_of, table

PERIODS_SCHEMA = "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, row int"
MESSAGES_SCHEMA = "n bigint, key int, time timestamp_ntz"
EPOCH = parse_timestamp("1970-01-01")
TICK = timedelta(microseconds=1)


def timestamp_from_offset(seconds):
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '2020-01-01'"))


@pytest.mark.parametrize(
    ("just_before", "sizes"),
    [
        (False, {"crowd": 1000}),
        (True, {"crowd": 12}),
        (False, {"crowd": 40, "tile_rows": 5}),
    ],
)
def test_point_in_time_join_matches_periods_valid_at_row_timestamp(
    spark, just_before, sizes
):
    rng = random.Random(3)
    times = [EPOCH + n * TICK for n in range(-60, 60)] + [
        datetime.min,
        datetime.max,
        None,
    ]
    keys = ["hot"] * 6 + ["a", "b", "", None]
    periods = [(rng.choice(keys), *rng.choices(times, k=2), n) for n in range(60)]
    periods += [("busy", times[n], times[n + 1 - n % 3], n) for n in range(1, 100)]
    rows = [
        (n % 300, rng.choice([*keys, "busy", "x"]), rng.choice(times))
        for n in range(400)
    ]

    def is_valid_at(start, end, time):
        if just_before:
            return (start is None or start < time) and (end is None or time <= end)
        return (start is None or start <= time) and (end is None or time < end)

    expected = []
    for row in rows + rows[:9]:
        _, key, time = row
        matches = [
            p[1:]
            for p in periods
            if None not in row and p[0] == key and is_valid_at(*p[1:3], time)
        ]
        expected += [(*row, *period) for period in matches or [(None,) * 3]]
    events_df = table(
        spark, rows + rows[:9], "row int, key string, `a.t` timestamp_ntz"
    )
    periods_df = table(spark, periods, PERIODS_SCHEMA)
    result = point_in_time_join(
        events_df, periods_df, "key", "a.t", just_before, **sizes
    )
    assert result.columns == [*events_df.columns, "valid_from", "valid_to", "row_"]
    assert to_multiset(result) == to_multiset(expected)
    assert "NestedLoop" not in plan_of(result) and "Cartesian" not in plan_of(result)


def test_untiled_plan_uses_one_join_for_matched_and_unmatched_rows(spark):
    events_df = table(
        spark, [("a", EPOCH), ("b", EPOCH)], "key string, t timestamp_ntz"
    )
    periods_df = materialize(table(spark, [("a", EPOCH, None, 1)], PERIODS_SCHEMA))
    result = point_in_time_join(events_df, periods_df, "key", "t")
    assert (
        plan_of(result).count("SortMergeJoin") == plan_of(result).count("FileScan") == 1
    )
    assert to_multiset(result.select("key", "row")) == to_multiset(
        [("a", 1), ("b", None)]
    )


@pytest.mark.parametrize("tile_rows", [2, 1000])
def test_row_is_null_padded_only_when_no_tile_matches(spark, tile_rows):
    periods = [
        (key, None, EPOCH + n * TICK, n) for n in range(9) for key in ("a", None)
    ]
    events = [
        ("a", EPOCH + 7 * TICK),
        ("a", EPOCH + 8 * TICK),
        ("a", None),
        (None, EPOCH),
    ]
    events_df = table(spark, [*events, ("b", EPOCH)] * 3, "key string, t timestamp_ntz")
    result = point_in_time_join(
        events_df,
        table(spark, periods, PERIODS_SCHEMA),
        "key",
        "t",
        tile_rows=tile_rows,
    )
    expected = {("a", 8): 3, ("a", None): 6, (None, None): 3, ("b", None): 3}
    assert to_multiset(result.select("key", "row")) == expected


def test_key_with_many_versions_avoids_quadratic_join(spark, no_broadcasts):
    base_df = spark.range(200_000).withColumn("key", F.lit(1))
    n = F.col("id")
    periods_df = base_df.withColumns(
        {
            "valid_from": timestamp_from_offset(2 * n),
            "valid_to": timestamp_from_offset(2 * n + 2),
        }
    )
    result = point_in_time_join(
        base_df.withColumn("t", timestamp_from_offset(2 * n + 1)),
        periods_df,
        "key",
        "t",
    )
    assert to_multiset(result.groupBy(n == F.col("id_")).count()) == {
        (True, 200_000): 1
    }


@pytest.mark.parametrize(
    ("n_rows", "n_periods"), [(60_000, 1), (1, 60_000), (60_000, 0)]
)
def test_hot_key_with_single_timestamp_is_distributed_across_partitions(
    spark, n_rows, n_periods
):
    key = F.lit(1)
    timestamp = timestamp_from_offset(F.lit(0))
    events_df = spark.range(n_rows).select(key.alias("key"), timestamp.alias("t"))
    period_columns = {
        "key": key,
        "valid_from": timestamp,
        "valid_to": timestamp_from_offset(F.col("id") + 1),
    }
    periods_df = spark.range(n_periods).withColumns(period_columns)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = point_in_time_join(events_df, periods_df, "key", "t", tile_rows=1000)
        partition_sizes = to_multiset(result.select(F.spark_partition_id()))
    assert partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 20_000


@pytest.mark.parametrize("crowd_bits", [3, 10])
def test_preceding_within_returns_highest_earlier_id_in_lookback_window(
    spark, crowd_bits
):
    rng, lookback = random.Random(4), 40 * TICK
    message_ids = sorted(rng.sample(range(-400, 400), 500))
    jitter = [0, 0, 1, -1, 5, -45, 80, -200]
    times = [EPOCH + (n // 4 + rng.choice(jitter)) * TICK for n in message_ids]
    rows = [(n, rng.choice([1, 1, 1, n]), time) for n, time in zip(message_ids, times)]
    rows += [(1000 + n, 2, EPOCH + (30 - n) * TICK * (n > 0)) for n in range(30)]
    rows += [
        (-(2**63), 3, EPOCH),
        (2**63 - 1, 3, EPOCH + lookback),
        (2000, None, EPOCH),
    ]

    def find_preceding_ids(message_id, key, time):
        return [
            n
            for n, k, t in rows
            if k == key and n < message_id and time - lookback <= t <= time
        ]

    messages = materialize(table(spark, rows, MESSAGES_SCHEMA))
    result = preceding_within(
        messages, messages, "key", "n", "time", lookback, materialize, crowd_bits
    )
    assert to_multiset(result) == to_multiset(
        (row[0], max(find_preceding_ids(*row)))
        for row in rows
        if find_preceding_ids(*row)
    )


def test_preceding_within_avoids_quadratic_join_on_hot_key(spark):
    messages = spark.range(200_000).withColumns(
        {"key": F.lit(1), "time": timestamp_from_offset(F.col("id"))}
    )
    result = preceding_within(
        messages, messages, "key", "id", "time", timedelta(30), materialize
    )
    assert to_multiset(result.groupBy(F.expr("id - preceding")).count()) == {
        (1, 199_999): 1
    }
