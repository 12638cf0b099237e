"""Tests for the accuracy of approximate aggregations and the guarantees of stratified sampling."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators import sketches
from tableprep.operators.sampling import stratified_sample
from tableprep.queries.estimates import approx_audience_overlap
from tableprep.sources.scratch import materialize
from tests.support import parse_timestamp, to_multiset, collect_rows, table


@pytest.fixture(scope="module")
def events():
    rng = random.Random(11)
    max_timestamp = parse_timestamp("9999-12-31 23:59:59.999999")
    return [
        (
            n,
            rng.choice([7, None, rng.randrange(150), *[rng.randrange(60_000)] * 3]),
            rng.choice(["", " ", "a", "A", None]),
            rng.choice(
                [
                    max_timestamp,
                    None,
                    *[
                        parse_timestamp("2019-01-01")
                        + timedelta(days=900 * rng.random())
                    ]
                    * 30,
                ]
            ),
        )
        for n in range(120_000)
    ]


@pytest.fixture(scope="module")
def df(spark, events):
    schema = "id long, user long, name string, time timestamp_ntz"
    return materialize(table(spark, events, schema).repartition(8))


def test_cardinalities_are_within_three_percent(df, events):
    for (_, non_null_count, estimate), values in zip(
        collect_rows(sketches.approx_cardinalities(df)), zip(*events)
    ):
        assert non_null_count == sum(value is not None for value in values)
        assert abs(estimate - len(set(values))) <= 0.03 * len(set(values))


def test_distinct_counts_roll_up_from_monthly_sketches(df, events):
    users_by_period: dict[tuple, list] = {}
    for _, user, _, time in events:
        if user is not None and time is not None:
            for period in (
                ("month", f"{time:%Y-%m}"),
                ("year", f"{time:%Y}"),
                ("total", "all"),
            ):
                users_by_period.setdefault(period, []).append(user)
    monthly = materialize(sketches.monthly_sketches(df, "time", "user"))
    assert monthly.agg(F.max(F.length("sketch"))).first()[0] < 33_000
    result = collect_rows(sketches.distinct_by_period(monthly))
    assert len(result) == len(users_by_period)
    for grain, period, n, estimate in result:
        users = users_by_period[grain, period]
        assert n == len(users) and estimate == pytest.approx(len(set(users)), rel=0.05)


def test_percentiles_are_observed_timestamps_within_rank_tolerance(df, events):
    result = collect_rows(
        sketches.approx_time_percentiles(df, "time", "name", (1, 25, 50, 95, 99))
    )
    assert len(result) == 25
    for name, pct, n, time in result:
        times = sorted(
            t for _, _, group, t in events if group == name and t is not None
        )
        min_rank = bisect_left(times, time) + 1
        max_rank = bisect_right(times, time)
        assert n == len(times) and min_rank <= max_rank
        assert min_rank - (n / 1000 + 1) <= n * pct / 100 <= max_rank + (n / 1000 + 1)


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(df, events):
    result = collect_rows(sketches.approx_frequent_values(df, ["id", "user", "name"]))
    for column, values in zip(df.columns[:3], zip(*events)):
        counts = Counter(str(value) for value in values if value is not None)
        reported = {
            item: (n, non_null_count)
            for name, item, n, non_null_count in result
            if name == column
        }
        total = counts.total()
        assert {item for item, n in counts.items() if n >= total / 100} <= set(reported)
        for item, (n, non_null_count) in reported.items():
            assert non_null_count == total and counts[item] >= non_null_count / 200
            assert abs(n - counts[item]) <= non_null_count / 200


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    rows = [(None, None)] * 3 + [(1, 0)] * 500 + [(2, n // 2) for n in range(100)]
    df = table(spark, rows, "stratum int, value int")
    sample = to_multiset(stratified_sample(df, ["stratum"], 20))
    assert Counter(row[:2] for row in sample.elements()) == {
        (3, None): 3,
        (500, 1): 20,
        (100, 2): 20,
    }
    assert not Counter(row[1:] for row in sample.elements()) - Counter(rows)
    assert sample == to_multiset(stratified_sample(df.repartition(5), ["stratum"], 20))
    assert sample != to_multiset(stratified_sample(df, ["stratum"], 20, seed=1))


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    n_strata = 1000
    position = F.col("id") % 100
    df = spark.range(100 * n_strata).select(
        (F.col("id") / 100).cast("int").alias("stratum"),
        F.greatest(position, F.lit(29)).alias("value"),
    )
    sampled_duplicates = (
        stratified_sample(df, ["stratum"], 10).filter("value = 29").count()
    )
    stddev = (n_strata * 10 * 0.3 * 0.7) ** 0.5
    assert abs(sampled_duplicates - n_strata * 3) < 4 * stddev


def exact_overlap_counts(left, right):
    left, right = set(left), set(right)
    return [
        len(subset)
        for subset in (left & right, left - right, right - left, left | right)
    ]


def test_large_audience_overlaps_are_estimated_from_bounded_sketches(spark, tmp_path):
    id_ranges = {
        1: (0, 900_000),
        2: (700_000, 1_200_000),
        3: (899_990, 900_010),
        4: (-9, -6),
    }
    yearly_dfs = [
        spark.range(*id_range).withColumn("year", F.lit(year))
        for year, id_range in id_ranges.items()
    ]
    users_df = reduce(DataFrame.union, yearly_dfs)
    partial_sketches = [
        sketches.set_sketches(users_df.filter(f"id % 3 != {n}"), "year", "id")
        for n in (0, 1)
    ]
    sketches.merge_set_sketches(
        partial_sketches[0].union(partial_sketches[1]), "year"
    ).write.parquet(f"{tmp_path}/s")
    stored = spark.read.parquet(f"{tmp_path}/s")
    assert stored.agg(F.max(F.length("sketch"))).first()[0] <= 2**20

    result = collect_rows(sketches.set_overlaps(stored, "year"))
    assert sorted(row[:2] for row in result) == list(combinations(id_ranges, 2))
    for a, b, _, _, *estimates in result:
        exact = exact_overlap_counts(range(*id_ranges[a]), range(*id_ranges[b]))
        assert estimates == pytest.approx(exact, abs=0.01 * exact[3])


def test_small_audience_overlaps_are_exact(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    audiences = defaultdict(list)
    badges_df = spark.read.parquet(f"{input_dir}/badges.parquet")
    for user, date in collect_rows(badges_df.select("_userid", "_date").dropna()):
        audiences[date.year].append(user)
    expected = []
    for a, b in combinations(sorted(audiences), 2):
        left, right = audiences[a], audiences[b]
        expected.append(
            (a, b, len(left), len(right), *exact_overlap_counts(left, right))
        )
    assert sorted(collect_rows(approx_audience_overlap(spark, input_dir))) == expected
