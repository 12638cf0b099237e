"""Test the skew-handling operators against brute-force reference implementations."""

import random
import time
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tableprep.operators import clustering, itemsets, ordering, pairs
from tableprep.operators.joins import lookup
from tableprep.operators.keys import split_duplicates
from tableprep.sources.scratch import materialize
from tableprep.sources.settings import session_settings
from tableprep.streaming.feed import deduplicate_locally
from tests.support import to_multiset, plan_of, collect_rows, table


def reference_connected_components(edges) -> dict:
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join_without_shuffling_hot_keys(spark, how):
    join_key = F.when(F.col("id") < 10_000, 7).when(F.col("id") < 25_000, F.col("id"))
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.range(7, 30_000, 3).select(
        F.col("id").cast("int").alias("key"), F.lit("x")
    )
    result_df = lookup(skewed_df, lookup_df, ["key"], how)
    assert to_multiset(result_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
    assert "BroadcastHashJoin" in plan_of(result_df) and "Union" in plan_of(result_df)


def test_lookup_broadcasts_only_tables_within_size_limit(spark):
    df = spark.range(5_000_000)
    assert "BroadcastHashJoin" in plan_of(lookup(df, spark.range(1000), ["id"]))
    wide_df = spark.range(1000).withColumn(
        "text", F.repeat(F.col("id").cast("string"), 10_000)
    )
    assert "BroadcastHashJoin" not in plan_of(lookup(df, materialize(wide_df), ["id"]))


@pytest.mark.usefixtures("no_broadcasts")
def test_split_duplicates_separates_rows_with_duplicate_keys(spark):
    ids = [*[7] * 2000, *[None] * 1000, *range(100, 3000), *range(100, 200)]
    df = table(spark, enumerate(ids), "place int, id long")
    duplicates_df, remaining_df = split_duplicates(df, "id")
    duplicate_ids = {7, *range(100, 200)}
    assert to_multiset(duplicates_df) == to_multiset(
        row for row in enumerate(ids) if row[1] in duplicate_ids
    )
    assert to_multiset(remaining_df) == to_multiset(
        row for row in enumerate(ids) if row[1] not in duplicate_ids
    )


def test_local_deduplication_reduces_hot_key_duplicates_without_shuffle(spark):
    key = F.when(F.col("id") % 3 == 0, 2**62 + 1).otherwise(2**62 + F.col("id") * 2)
    messages_df = spark.range(0, 60_000, 1, 2).select(key.alias("key"))
    deduplicated_df = deduplicate_locally(messages_df, "key")
    key_counts = to_multiset(deduplicated_df)
    assert (
        key_counts.keys() == to_multiset(messages_df).keys()
        and key_counts[2**62 + 1,] < 10
    )
    assert "Exchange" not in plan_of(deduplicated_df)


@pytest.mark.parametrize("size", [0, 1, 40, 5000])
def test_next_row_and_running_totals_cross_range_boundaries(spark, size):
    rng = random.Random(size)
    keys = {(rng.choice([None, 1, 7, 7]), f"é{rng.random()}") for _ in range(size)}
    keys = sorted(keys, key=lambda key: (key[0] is not None, key[0], key[1]))
    weights = [rng.randrange(9) for _ in keys]
    df = table(
        spark, [(*key, w) for key, w in zip(keys, weights)], "a int, b string, w int"
    )

    next_df = ordering.with_next(df, ["a", "b"]).select("b", "next.b")
    assert to_multiset(next_df) == to_multiset(pairwise([*(b for _, b in keys), None]))
    totals_df = ordering.with_exclusive_running_total(
        df, ["a", "b"], F.col("w"), "before"
    ).select("b", "before")
    assert to_multiset(totals_df) == to_multiset(
        zip((b for _, b in keys), accumulate(weights, initial=0))
    )


def test_ranges_stay_small_with_skewed_leading_key(spark):
    df = spark.range(100_000).select(F.least("id", F.lit(5)).alias("user"), "id")
    ranged_df, _ = ordering._assign_ranges(df, ["user", "id"])
    assert ranged_df.groupBy("_range").count().agg(F.max("count")).first()[0] < 8_000


def test_gaps_are_computed_per_group_without_overflow(spark):
    df = table(
        spark,
        [(1, -(2**63)), (1, 2**63 - 1), (2, -(2**63)), (3, 5), (3, 6), (3, 8)],
        "g int, v long",
    )
    assert set(collect_rows(ordering.gaps(df, "v", by=["g"]))) == {
        (1, 1 - 2**63, 2**63 - 2),
        (3, 7, 7),
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *pairwise(range(200, 400)),
        (999, 999),
    ]
    edges += [(2000, leaf) for leaf in range(1000, 1500)]
    edges += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(200)]
    result_df = clustering.connected_components(table(spark, edges, "a long, b long"))
    assert to_multiset(result_df) == to_multiset(
        reference_connected_components(edges).items()
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_typo_clusters_match_components_at_edit_distance_one(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("ab🪁", k=rng.randrange(5, 9))) for _ in range(150)}
    long_text = "".join(rng.choices("abc", k=20_000))
    texts |= {
        long_text,
        long_text[:9000] + long_text[9001:],
        long_text[:-2] + "xx",
        "abcdefgh",
        "abdcefgh",
    }
    edges = [
        (left, right)
        for left, right in combinations(texts, 2)
        if _within_one_edit(left, right)
    ]
    texts_by_cluster: dict[bytes, set] = {}
    clusters_df = clustering.cluster_typos(
        table(spark, zip(texts), "text string"), "text"
    )
    for text, cluster in collect_rows(clusters_df, "text", "cluster"):
        texts_by_cluster.setdefault(cluster, set()).add(text)
    assert {
        text: min(group) for group in texts_by_cluster.values() for text in group
    } == reference_connected_components(edges)


def _within_one_edit(left: str, right: str) -> bool:
    while left and right and left[-1] == right[-1]:
        left, right = left[:-1], right[:-1]
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    prefix_len = min(len(left), len(right)) if prefix_len is None else prefix_len
    return len(left) - prefix_len <= 1 and len(right) - prefix_len <= 1


@pytest.mark.parametrize("sets_per_page", [100_000, 60])
def test_frequent_sets_match_brute_force_counts(spark, monkeypatch, sets_per_page):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_CHUNK", 50)
    monkeypatch.setattr(itemsets, "_ROWS_PER_BATCH", 20)
    rng = random.Random(5)
    items = ["", "a", "B", "é", "🪁", "\uffff", *(f"n{n}" for n in range(14))]
    baskets = [
        set(rng.choices(items, range(20, 0, -1), k=rng.randrange(12)))
        for _ in range(300)
    ]
    baskets.append({*items, "rare"})
    basket_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in combinations(sorted(basket), size)
    )
    result_df = itemsets.frequent_sets(
        table(spark, basket_items, "owner long, item string"), 12, 4, sets_per_page
    )
    assert to_multiset(result_df) == to_multiset(
        (subset, n) for subset, n in support_counts.items() if n >= 12
    )
    assert any(len(subset) == 4 and n >= 12 for subset, n in support_counts.items())


def test_frequent_sets_use_one_pass_per_size_without_collecting_to_driver(
    spark, monkeypatch
):
    items_df = table(
        spark, [(n, x) for n in range(3) for x in "abcde"], "owner long, item string"
    )
    df_class, passes = type(items_df), []
    map_in_arrow = df_class.mapInArrow
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class, "toArrow", lambda _: pytest.fail("sets left the cluster")
        )
        patch.setattr(
            df_class,
            "mapInArrow",
            lambda *args: passes.append(1) or map_in_arrow(*args),
        )
        result_df = itemsets.frequent_sets(items_df, 3, 3, sets_per_page=2)
    assert to_multiset(result_df) == to_multiset(
        (s, 3) for size in (1, 2, 3) for s in combinations("abcde", size)
    )
    assert len(passes) == 2


def test_pair_weights_match_brute_force_sums(spark, monkeypatch):
    monkeypatch.setattr(pairs, "_ITEMS_PER_BLOCK", 8)
    monkeypatch.setattr(pairs, "_PAIRS_PER_CHUNK", 100)
    rng = random.Random(3)
    basket_items = []
    weights = Counter()
    squared_weights = Counter()
    for owner, size in enumerate([1, 2, 8, 9, 60, *rng.choices(range(1, 20), k=100)]):
        basket, weight = rng.sample(range(60), size), rng.randrange(1, 1000)
        basket_items += [(owner, item_id, size, weight) for item_id in basket]
        for pair in combinations(sorted(basket), 2):
            weights[pair] += weight
            squared_weights[pair] += weight**2
    basket_items = table(
        spark, basket_items, "owner long, number long, size long, weight long"
    )
    result_df = pairs.pair_weights(basket_items, materialize)
    assert to_multiset(result_df) == to_multiset(
        (*pair, weights[pair], squared_weights[pair]) for pair in weights
    )


def test_running_totals_are_planned_quickly_with_many_shuffle_partitions(spark):
    df = materialize(spark.range(100_000))
    start_time = time.perf_counter()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        plan_of(
            ordering.with_exclusive_running_total(df, ["id"], F.lit(1), "before")
            .groupBy()
            .sum()
        )
    assert time.perf_counter() - start_time < 30
