import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tableprep.operators import similarity
from tableprep.operators.similarity import similar_groups
from tests.support import to_multiset, table


def brute_force_similarity(sets, threshold):
    groups = {owner: {owner} for owner in sets}
    for (a, items_a), (b, items_b) in combinations(sets.items(), 2):
        if groups[a] is not groups[b] and len(items_a & items_b) >= threshold * len(
            items_a | items_b
        ):
            merged_group = groups[a] | groups[b]
            groups |= dict.fromkeys(merged_group, merged_group)
    rows = [
        (owner, len(sets[owner]), min(group), len(group))
        for owner, group in groups.items()
    ]
    return [row for row in rows if row[-1] > 1]


def held(spark, sets):
    rows = [(owner, f"item {item}") for owner, items in sets.items() for item in items]
    return table(spark, rows, "owner bigint, item string")


@pytest.mark.parametrize(
    ("threshold", "crowd"),
    [(Fraction(7, 10), 16), (Fraction(1, 2), 512), (Fraction(1), 512)],
)
def test_groups_match_brute_force_jaccard_comparison(spark, threshold, crowd):
    rng = random.Random(6)
    small_sets = [set(rng.sample(range(16), rng.randint(1, 6))) for _ in range(500)]
    large_sets = [set(rng.sample(range(100, 400), 30)) for _ in range(40)]
    perturbed_sets = [
        set(rng.sample(sorted(s), rng.randint(19, 25))) | {rng.random()}
        for s in large_sets
    ]
    # Sets that share a large subset; some pairs meet the similarity threshold but most do not.
    extras = [rng.sample(range(520, 900), rng.randint(4, 7)) for _ in range(60)]
    overlapping_sets = [{*range(500, 520), *extra} for extra in extras]
    boundary_sets = [set(range(1000, 1007)), set(range(1000, 1010)), set(range(2000))]
    sets = dict(
        enumerate(
            [
                *small_sets,
                *large_sets,
                *perturbed_sets,
                *overlapping_sets,
                *boundary_sets,
            ],
            start=-5,
        )
    )
    result_df = similar_groups(held(spark, sets), threshold, crowd)
    assert to_multiset(result_df) == to_multiset(
        brute_force_similarity(sets, threshold)
    )


def test_sets_connected_only_through_shared_subset_form_one_group(spark):
    sets = {n: {"a", "b", "c", n} for n in range(1, 30)} | {50: {"a", "b", "c"}}
    result_df = similar_groups(held(spark, sets), crowd=2)
    assert to_multiset(result_df) == to_multiset(
        (owner, len(items), 1, 30) for owner, items in sets.items()
    )


def test_edge_count_is_bounded_for_exact_and_near_duplicates(
    spark, monkeypatch, no_broadcasts
):
    edge_counts = []
    components = similarity.connected_components
    monkeypatch.setattr(
        similarity,
        "connected_components",
        lambda edges: edge_counts.append(edges.count()) or components(edges),
    )
    items = F.array_append(
        F.sequence(F.lit(-9), F.lit(-1)), F.least("id", F.lit(20_000))
    )
    owner_items_df = spark.range(40_000).select(
        F.col("id").alias("owner"), F.explode(items).alias("item")
    )
    result_df = (
        similar_groups(owner_items_df).groupBy("representative", "group_size").count()
    )
    assert (
        to_multiset(result_df) == {(0, 40_000, 40_000): 1} and edge_counts[0] < 100_000
    )
