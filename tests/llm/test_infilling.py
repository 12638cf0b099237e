import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableprep.llm import queries
from tableprep.llm.infilling import (
    MultibyteIndex,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_duckdb_query,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset, plan_of, collect_rows

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s:.)",
    "line": "[^\n]*\n|[^\n]+",
}
ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
TEXT_FRAGMENTS = [*"abZ@[`{ \n<>PSMéß€😀́\x00", "<P", "S>", "word"]


def reference_infill(doc_id, text, unit):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < 20 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def generate_mixed_rows():
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 12))) for n in range(100, 2100)
    ]
    return [*EDGE_CASE_ROWS, *random_rows, (20, "é😀" * 300_000), (21, "a <M> b")]


@given(st.text())
def test_index_converts_offsets_and_stores_only_multibyte_characters(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:i].encode()) for i in char_offsets])
    assert (index.to_bytes(char_offsets) == byte_offsets).all() and (
        index.to_chars(byte_offsets) == char_offsets
    ).all()
    assert len(index) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_output_matches_reference_and_round_trips(spark, unit):
    rows = generate_mixed_rows()
    result_df = fill_in_middle(create_documents_df(spark, rows), unit=unit)
    assert to_multiset(result_df.select("doc_id", *ADDED_COLUMNS)) == to_multiset(
        reference_infill(*row[:2], unit) for row in rows
    )
    assert (
        result_df.filter(
            ~restore_original_text().eqNullSafe(F.coalesce("text", F.lit("")))
        ).count()
        == 0
    )


def test_rates_seed_and_sentinels_are_configurable(spark):
    sentinels = Sentinels("<|pre|>", "<|mid|>", "«suf»")
    docs_df = create_documents_df(spark, [(n, "a <P> b « c") for n in range(2000)])
    result_df = fill_in_middle(
        docs_df, seed=5, percent=50, spm_percent=50, sentinels=sentinels
    )
    form_counts = Counter(form for (form,) in collect_rows(result_df, "form"))
    assert form_counts == pytest.approx({"plain": 1000, "psm": 500, "spm": 500}, abs=80)
    assert (
        result_df.filter(
            restore_original_text(marks=sentinels) != F.col("text")
        ).count()
        == 0
    )
    assert to_multiset(result_df) != to_multiset(
        fill_in_middle(docs_df, 6, 50, 50, sentinels=sentinels)
    )


@pytest.mark.parametrize(
    "marks", [("<A>", "<A>", "<B>"), ("|a|", "b", "c"), ("", "b", "c")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_overwrites_output_columns_and_preserves_others(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS[:5])
    ).withColumn("Form", F.lit(7))
    result_df = fill_in_middle(docs_df)
    assert result_df.columns == [
        *docs_df.columns[:-1],
        *ADDED_COLUMNS,
    ] and preserves_conflicting_columns(result_df)
    assert fill_in_middle(docs_df.limit(0)).count() == 0
    assert collect_rows(fill_in_middle(docs_df.filter("doc_id < 3")), "output") == [
        ("",),
        ("",),
    ]


def test_replaces_invalid_utf8_and_does_not_shuffle(spark):
    # Synthetic input containing invalid UTF-8 bytes.
    docs_df = spark.range(20).selectExpr(
        "id AS doc_id", "CAST(X'61E28062F0' AS STRING) AS text"
    )
    result_df = fill_in_middle(docs_df)
    assert set(collect_rows(result_df.select("n_units", restore_original_text()))) == {
        (4, "a�b�")
    }
    assert "Exchange" not in plan_of(result_df)


def test_infilled_sample_documents_match_duckdb(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = run_duckdb_query(queries.INFILLED_DOCUMENTS_SQL, folder)
    assert to_multiset(queries.infilled_documents(spark, folder)) == to_multiset(
        expected
    )
