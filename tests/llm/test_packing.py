import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableprep.llm import bin_packing, packing, queries, tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_rows, table

LENGTHS = st.lists(st.integers(1, 30), max_size=11)


def load_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def expand_bin_patterns(patterns):
    return [
        [x for x, n in p.items for _ in range(n)]
        for p in patterns
        for _ in range(p.bins)
    ]


def find_min_bin_count(lengths, capacity=30):
    @cache
    def search(remaining, loads):
        if not remaining:
            return len(loads)
        bins = enumerate((*loads, 0))
        candidates = {
            (*loads[:n], load + remaining[0], *loads[n + 1 :]) for n, load in bins
        }
        return min(
            search(remaining[1:], tuple(sorted(x)))
            for x in candidates
            if max(x) <= capacity
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


@settings(max_examples=400, deadline=None)
@given(LENGTHS | st.lists(st.integers(6, 18), max_size=11))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining_counts = bin_packing.reduce_by_dominance(Counter(lengths), 30)
    remaining = list(Counter(remaining_counts).elements())
    assert sorted(sum(expand_bin_patterns(fixed), remaining)) == sorted(lengths)
    assert all(sum(items) <= 30 for items in expand_bin_patterns(fixed))
    assert len(expand_bin_patterns(fixed)) + find_min_bin_count(
        remaining
    ) == find_min_bin_count(lengths)


@given(st.lists(st.integers(1, 30), max_size=200))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = expand_bin_patterns(bin_packing.best_fit_decreasing(Counter(lengths), 30))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        lengths
    )


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    histogram = {n: rng.randint(1, 10**10 // (n + 200)) for n in range(1, 2049)}
    plan = bin_packing.plan_bins(histogram, 2048)
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert (
        sum(len(p.items) for p in plan) < 50_000
        and sum(p.bins for p in plan) < 1.001 * lower_bound
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(2)
    fragments = [
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "\x85",
        "e",
        "\u0301",
        "'s",
        "Σ",
        "İ",
        "1",
        ".",
        "ab",
    ]
    fragments += ["J", "\u030c", "E", ",", "!", "'", "@", "[", "`", "{", "Z"]
    encoder = tokens.CachingEncoder(Path(path).read_text("utf-8"), remembered=50)
    tokenizer = load_tokenizer(path)
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)
        ]
        ids, ends = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, ends[:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rows = [row[:2] for row in EDGE_CASE_ROWS if row[0] != 7] + [
        (30, "a " * 63),
        (31, "a " * 64),
    ]
    rows += [(n, generate_text(n, n % 23)) for n in range(100, 400)]
    path = queries.get_tokenizer_path()
    tokenizer, expected = load_tokenizer(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        ]

    pieces_df = tokens.tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)), path, capacity=64
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), capacity=64)
    assert (
        preserves_conflicting_columns(packed_df)
        and packed_df.filter("start != 64 * piece").isEmpty()
    )
    sequences = packing.assemble_sequences(packed_df).collect()
    actual = []
    for sequence in sequences:
        ids, starts = np.frombuffer(sequence.ids, "<u4"), [
            b.offset for b in sequence.boundaries
        ]
        assert len(ids) == sequence.length <= 64 and starts[0] == 0
        for boundary, part in zip(sequence.boundaries, np.split(ids, starts[1:])):
            actual.append((boundary.doc_id, boundary.piece, tuple(part.tolist())))
    assert to_multiset(actual) == to_multiset(expected)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(len(ids) for _, _, ids in expected) / 64 + 3


def test_packing_handles_skewed_lengths_and_rejects_oversized_pieces(spark):
    lengths = [3] * 9000 + [7] * 2000 + [10] * 5
    pieces_df = table(
        spark, [(1, 0, n) for n in lengths], "doc_id bigint, piece int, length bigint"
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) == 5 + 2000 + 2334 and sum(
        sequence_lengths.values()
    ) == sum(lengths)
    with pytest.raises(ValueError, match="5 pieces have no length from 1 to 9"):
        packing.pack_pieces(pieces_df, 9)


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokens.tokenize_into_pieces(
        create_documents_df(spark, []), queries.get_tokenizer_path()
    )
    assert packing.assemble_sequences(packing.pack_pieces(pieces_df)).count() == 0
