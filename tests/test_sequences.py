import random
from collections import Counter
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from tableprep.operators.sequences import frequent_sequences
from tableprep.sources import scratch
from tableprep.sources.scratch import materialize
from tests.support import to_multiset, table

EVENTS_SCHEMA = "owner bigint, item string, time bigint"


def enumerate_subsequences(history):
    """Return all item subsequences with strictly increasing times in a (time, item) history."""
    candidates = (
        c
        for size in range(1, len(history) + 1)
        for c in combinations(sorted(history), size)
    )
    increasing = (c for c in candidates if all(a[0] < b[0] for a, b in pairwise(c)))
    return {tuple(item for _, item in subsequence) for subsequence in increasing}


def test_support_counts_match_brute_force_enumeration(spark):
    rng = random.Random(8)
    histories = [
        {
            (rng.randrange(8), rng.choice(["a", "a", "b", "", f"rare {n}"]))
            for _ in range(n % 11)
        }
        for n in range(150)
    ]
    rows = [
        (n, item, time) for n, history in enumerate(histories) for time, item in history
    ]
    counts = Counter(
        seq for history in histories for seq in enumerate_subsequences(history)
    )
    expected = [(items, n) for items, n in counts.items() if n >= 4]
    events_df = materialize(table(spark, rows, EVENTS_SCHEMA))
    assert to_multiset(frequent_sequences(events_df, 4)) == to_multiset(expected)
    assert to_multiset(frequent_sequences(events_df, 4, 2)) == to_multiset(
        r for r in expected if len(r[0]) <= 2
    )


def test_skewed_owner_sequences_are_counted_across_segments(spark, no_broadcasts):
    time = F.col("id")
    item = F.when(time == 0, "first").when(time == 99_999, "last").otherwise("noise")
    skewed_df = spark.range(100_000).select(F.lit(7), item, time)
    ordered_items = ["last", "first", "noise", "last", "noise"]
    events_df = table(
        spark, [(1, item, ts) for ts, item in enumerate(ordered_items)], EVENTS_SCHEMA
    ).union(skewed_df)
    condensed_history = [(0, "first"), (1, "noise"), (2, "noise"), (3, "last")]
    expected = enumerate_subsequences(
        list(enumerate(ordered_items))
    ) & enumerate_subsequences(condensed_history)
    assert to_multiset(frequent_sequences(materialize(events_df), 2)) == to_multiset(
        (items, 2) for items in expected
    )


def test_scratch_tables_do_not_exceed_input_row_count_for_short_histories(
    spark, monkeypatch
):
    rows = [
        (owner, item, ts) for owner in range(200) for ts, item in enumerate("abcde")
    ]
    events_df = materialize(table(spark, rows, EVENTS_SCHEMA))
    row_counts = []
    save = scratch.save

    def save_and_count(*args):
        saved_df = save(*args)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(scratch, "save", save_and_count)
    expected = [
        (items, 200) for items in enumerate_subsequences(list(enumerate("abcde")))
    ]
    assert to_multiset(frequent_sequences(events_df, 200)) == to_multiset(expected)
    assert max(row_counts) <= len(rows)


def test_support_counts_are_summed_across_blocks_and_long_histories(spark, monkeypatch):
    monkeypatch.setattr("tableprep.operators.sequences._LONGEST_UNCUT", 7)
    monkeypatch.setattr("tableprep.operators.sequences._EVENTS_PER_BLOCK", 40)
    monkeypatch.setattr("tableprep.operators.histories._STEPS_AT_ONCE", 5)
    rng = random.Random(3)
    histories = [
        [(rng.randrange(5), rng.choice("aaabbcde")) for _ in range(n % 12)]
        for n in range(120)
    ]
    rows = [
        (n, item, time) for n, history in enumerate(histories) for time, item in history
    ]
    counts = Counter(
        seq for history in histories for seq in enumerate_subsequences(history)
    )
    result_df = frequent_sequences(materialize(table(spark, rows, EVENTS_SCHEMA)), 3)
    assert to_multiset(result_df) == to_multiset(
        (items, n) for items, n in counts.items() if n >= 3
    )
