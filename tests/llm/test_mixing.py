import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableprep.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset, plan_of, collect_rows, table


@pytest.fixture
def skewed(spark):
    sources = ["big"] * 6000 + ["small"] * 1500 + [None] * 500
    return create_documents_df(
        spark, [(n, "x" * 9, "en", source) for n, source in enumerate(sources)]
    )


def reference_quantile(probability, mean):
    count, cdf = -1, 0.0
    while cdf < probability:
        count += 1
        cdf += (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            if mean
            else 1
        )
    return count


def test_poisson_quantile_inverts_cdf(spark):
    means = [0.0, 0.01, 0.7, 1.0, 9.5, 130.0, 5000.0]
    probabilities = [1e-9, 0.05, 0.41, 0.5, 0.97, 0.99999]
    cases_df = table(
        spark, [(p, m) for p in probabilities for m in means], "p double, mean double"
    )
    result_df = cases_df.select("*", mixing.poisson_quantile(F.col("p"), F.col("mean")))
    assert all(
        count == reference_quantile(p, mean)
        for p, mean, count in collect_rows(result_df)
    )


def test_mix_matches_target_weights_and_budget(skewed):
    weights = {"big": 1, "small": 2, None: 1, "absent": 9}
    rates_df = mixing.compute_repetition_rates(skewed, weights, budget=160_000)
    expected = {"big": 2 / 3, "small": 16 / 3, None: 8}
    assert dict(collect_rows(rates_df, "source", "rate")) == pytest.approx(expected)
    mixed_rows = collect_rows(
        mixing.replicate_documents(skewed, rates_df),
        "source",
        "doc_id",
        "copy",
        "copies",
    )
    source_counts = Counter(row[0] for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"big": 4000, "small": 8000, None: 4000}, rel=0.05
    )
    assert len({row[1:3] for row in mixed_rows}) == len(mixed_rows)
    assert all(copy < copies for _, _, copy, copies in mixed_rows)
    big_source_copies = Counter(row[1] for row in mixed_rows if row[0] == "big")
    assert len(big_source_copies) == pytest.approx(
        6000 * (1 - math.exp(-2 / 3)), rel=0.05
    )
    for segment in (mixed_rows[:2000], mixed_rows[-2000:]):
        assert sum(row[0] == "small" for row in segment) == pytest.approx(1000, rel=0.1)


def test_order_depends_on_seed_but_not_partitioning_or_join_strategy(
    skewed, no_broadcasts
):
    rates_df = mixing.compute_repetition_rates(skewed, temperature=2)
    baseline = collect_rows(
        mixing.replicate_documents(skewed, rates_df), "doc_id", "copy"
    )
    assert (
        collect_rows(
            mixing.replicate_documents(skewed.repartition(7), rates_df),
            "doc_id",
            "copy",
        )
        == baseline
    )
    assert (
        collect_rows(
            mixing.replicate_documents(skewed, rates_df, seed=1), "doc_id", "copy"
        )
        != baseline
    )


def test_drops_unweighted_sources_and_supports_high_repetition_rates(spark):
    docs_df = create_documents_df(
        spark, [(1, "a", "en", "rare"), (2, "b", "en", "unwanted")]
    )
    mixed_df = mixing.replicate_documents(
        docs_df, mixing.compute_repetition_rates(docs_df, {"rare": 1}, budget=20_000)
    )
    actual = sorted(collect_rows(mixed_df, "doc_id", "copy"))
    assert actual == [(1, copy) for copy in range(len(actual))]
    assert len(actual) == pytest.approx(10_000, rel=0.05)


def test_mixes_all_edge_case_rows_without_python_udfs(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    rates_df = mixing.compute_repetition_rates(docs_df).withColumn("rate", F.lit(20.0))
    mixed_df = mixing.replicate_documents(docs_df, rates_df)
    assert to_multiset(
        mixed_df.where("copy = 0").select("doc_id", "text")
    ) == to_multiset(row[:2] for row in EDGE_CASE_ROWS)
    assert preserves_conflicting_columns(mixed_df)
    assert not any(
        keyword in plan_of(mixed_df) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        mixing.replicate_documents(
            docs_df, mixing.compute_repetition_rates(docs_df)
        ).count()
        == 0
    )
