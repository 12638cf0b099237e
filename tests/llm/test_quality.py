import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tableprep.llm import quality, queries
from tableprep.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    QualityPolicy,
    Rule,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, plan_of, collect_rows

# Synthetic low-quality texts, keyed by the standard policy rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 20)} {generate_text(3, 20)} {generate_text(2, 20)}",
    "symbols": generate_text(4).replace(" ", " | "),
    "stutter": " ".join(
        word for word in generate_text(5, 10).split() for _ in range(4)
    ),
    "shouting": generate_text(6).upper(),
    "few_letters": generate_text(7).replace(" ", "............ "),
}


def reference_quality_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "é ", "#", "\n", "\r\n", "\x1c", "\xa0", "\v"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + EDGE_CASE_ROWS
    ledger_df = quality.build_ledger(create_documents_df(spark, rows))
    expected = [(row[0], *reference_quality_metrics(row[1])) for row in rows]
    assert to_multiset(
        ledger_df.select("doc_id", *quality.METRIC_COLUMNS[:5])
    ) == to_multiset(expected)
    assert any(row[-1] for row in expected) and any(row[-2] for row in expected)


def test_low_quality_texts_fail_their_rules_and_prose_passes(spark):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (10, generate_text(10, 20)),
        (11, generate_text(11, 5000)),
        (12, None),
    ]
    result_df = quality.apply_policy(
        quality.build_ledger(create_documents_df(spark, rows))
    )
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == {10, 11}
    for doc_id, rule_name in enumerate(LOW_QUALITY_TEXTS):
        assert rule_name in results_by_id[doc_id].failed_rules.split(",")
    assert results_by_id[12].failed_rules == "too_short"


def test_repeated_passages_rule_allows_at_most_thirty_percent(spark):
    def build_text(filler_count):
        return f"{generate_text(1, 15)} {' '.join(f'w{n}' for n in range(filler_count))} {generate_text(1, 15)}"

    ledger_df = quality.build_ledger(
        create_documents_df(spark, [(1, build_text(70)), (2, build_text(69))])
    )
    assert dict(
        collect_rows(quality.apply_policy(ledger_df, BASE_POLICY), "doc_id", "kept")
    ) == {1: 1, 2: 0}


def test_ablations_match_rerunning_policy_without_each_rule(spark):
    rng = random.Random(2)
    bitmasks = [
        sum(1 << r.bit for r in RULES if rng.random() < 0.2) for _ in range(400)
    ]
    ledger_df = spark.createDataFrame(
        [(b, 3) for b in bitmasks], "failed_bits bigint, n_words bigint"
    )

    def is_accepted(failed_bits, excluded_rule=None):
        names = {
            r.name
            for r in RULES
            if failed_bits >> r.bit & 1 and r.name != excluded_rule
        }
        return (
            not names & set(STANDARD_POLICY.fatal)
            and len(names & set(STANDARD_POLICY.minor)) <= 1
        )

    ablations = {
        row.rule: row for row in quality.compute_rule_ablations(ledger_df).collect()
    }
    for rule in RULES:
        regained = sum(
            is_accepted(b, rule.name) and not is_accepted(b) for b in bitmasks
        )
        row = ablations[rule.name]
        assert row.failed == sum(b >> rule.bit & 1 for b in bitmasks)
        assert (row.regained, row.regained_words) == (regained, 3 * regained)
    changes_df = quality.compare_policies(ledger_df, BASE_POLICY, STANDARD_POLICY)
    expected = Counter((not b & 3, is_accepted(b)) for b in bitmasks)
    assert {(old, new): n for old, new, n, _ in collect_rows(changes_df)} == expected


def test_stored_ledger_supports_new_rules_only_after_reevaluation(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 30)), (2, generate_text(2, 300))]
    )
    quality.build_ledger(docs_df).drop("text").write.parquet(str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    rules = (*RULES, Rule(62, "too_long", "n_words > 100"))
    policy = QualityPolicy("v3", ("too_long",))
    with pytest.raises(SparkRuntimeException, match="lacks a rule of policy v3"):
        quality.apply_policy(ledger_df, policy, rules).collect()
    result_df = quality.apply_policy(
        quality.evaluate_rules(ledger_df, rules), policy, rules
    )
    assert set(collect_rows(result_df, "doc_id", "kept", "policy")) == {
        (1, True, "v3"),
        (2, False, "v3"),
    }


def test_filter_evaluates_udf_once_and_leaves_accepted_rows_unchanged(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("kept", F.lit("mine"))
    accepted_df = quality.filter_accepted(docs_df)
    assert accepted_df.columns == docs_df.columns and preserves_conflicting_columns(
        accepted_df
    )
    assert Counter(doc_id for (doc_id,) in collect_rows(accepted_df, "doc_id"))[9] == 3
    assert plan_of(accepted_df).split("Initial Plan")[0].count("ArrowEvalPython") == 1


def test_empty_input_produces_empty_ledger_and_zero_ablation_counts(spark):
    ledger_df = quality.build_ledger(create_documents_df(spark, []))
    assert ledger_df.count() == 0
    assert to_multiset(quality.compute_rule_ablations(ledger_df)) == to_multiset(
        (rule.name, 0, 0, 0, None) for rule in RULES
    )


def test_policy_decisions_match_sample_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    joined_df = (
        queries.quality_ledger(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    decisions = collect_rows(joined_df, "kept", "quality")
    assert (
        sum(kept == bool(label) for kept, label in decisions)
        >= 0.99 * len(decisions)
        > 100
    )
