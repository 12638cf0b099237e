import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tableprep.llm import order_minhash
from tableprep.llm.order_minhash import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprints,
)
from tableprep.llm.sensitivity import compute_edit_sensitivity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    spark_hash,
    with_conflicting_columns,
    split_words,
)
from tests.support import plan_of, collect_rows, table


def reference_order_minhash(text, k=5, num_slots=64):
    """Rank every (k-mer, occurrence) pair in every slot and hash each slot's top two in text order."""
    word_hashes = [(spark_hash(word), 8) for word in split_words(text)]
    high_mask = ~(2**27 - 1)
    kmers = [
        spark_hash((0, 4), *word_hashes[i : i + k])
        for i in range(max(len(word_hashes) - k + 1, 1))
    ]
    slot_entries = [[] for _ in range(num_slots)]
    occurrences = Counter()
    for position, kmer in enumerate(kmers):
        item_hash = (
            spark_hash((kmer & high_mask, 8), (occurrences[kmer], 4))
            if occurrences[kmer]
            else kmer
        )
        occurrences[kmer] += 1
        first_slot = item_hash >> 57
        stride = item_hash >> 51 | 1
        rank = item_hash & (2**51 - 1) & high_mask
        for probe in range(num_slots):
            slot_entries[(first_slot ^ probe * stride) % num_slots].append(
                (probe, rank, position)
            )
    top_positions = [
        sorted(entry[2] for entry in sorted(entries)[:2]) for entries in slot_entries
    ]
    digests = [
        spark_hash((slot, 4), *[(kmers[p], 8) for p in positions])
        for slot, positions in enumerate(top_positions)
    ]
    return "".join(f"{digest >> 32:08x}" for digest in digests)


def compute_similarities(spark, pairs, settings=OrderMinHash()):
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = with_fingerprints(
        with_fingerprints(pairs_df, "a", "x", settings), "b", "y", settings
    )
    similarity_df = fingerprints_df.select(
        "n", fingerprint_similarity(F.col("x"), F.col("y"))
    )
    return [similarity for _, similarity in sorted(collect_rows(similarity_df))]


@pytest.mark.parametrize("spare_arrivals", [8, 0])
def test_fingerprints_match_brute_force_reference(spark, spare_arrivals):
    texts = [
        None,
        "one",
        "a b c d e f",
        "a " * 40,
        "a b c " * 90,
        generate_text(1, 30),
        generate_text(2, 1500),
    ]
    settings = OrderMinHash(spare_arrivals=spare_arrivals)
    result_df = with_fingerprints(
        create_documents_df(spark, list(enumerate(texts))), settings=settings
    )
    expected = {text: reference_order_minhash(text) for text in texts}
    assert dict(collect_rows(result_df, "text", "fingerprint")) == expected


def test_similarity_decreases_with_edit_count(spark):
    def make_edited_pair(seed, num_edits):
        words = generate_text(seed, 400).split()
        for index in random.Random(seed).sample(range(200, 400), num_edits):
            words[index] = "changed"
        return generate_text(seed, 400), " ".join(words)

    similarities = compute_similarities(
        spark,
        [make_edited_pair(seed, n) for n in (0, 3, 15, 200) for seed in range(20)],
    )
    no_edits, few_edits, some_edits, half_edited = (
        mean(similarities[start : start + 20]) for start in range(0, 80, 20)
    )
    assert (
        1
        == no_edits
        > few_edits
        > some_edits
        > half_edited
        == pytest.approx(1 / 9, abs=0.03)
    )
    assert compute_similarities(spark, [(generate_text(1), generate_text(2))]) == [0]


def test_order_and_repetition_affect_similarity_for_equal_kmer_sets(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    swapped, doubled = compute_similarities(spark, pairs, OrderMinHash(k=1, slots=256))
    assert 0.3 < swapped < 0.75 and 0.1 < doubled < 0.5


def test_character_mode_supports_scripts_without_spaces(spark):
    text = "".join(chr(0x4E00 + n * 7 % 500) for n in range(400))
    (similarity,) = compute_similarities(
        spark, [(text, text[:-5])], OrderMinHash(characters=True)
    )
    assert 0.8 < similarity <= 1


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (20, "same " * 100_000)])
    )
    result_df = with_fingerprints(docs_df)
    by_id = dict(collect_rows(result_df, "doc_id", "fingerprint"))
    assert (
        by_id[1] == by_id[2] == by_id[3] != by_id[4]
        and by_id[-(2**63)] == by_id[2**63 - 1]
    )
    assert {len(value) for value in by_id.values()} == {
        512
    } and preserves_conflicting_columns(result_df)
    plan = plan_of(with_fingerprints(spark.range(3).selectExpr("string(id) AS text")))
    assert not any(keyword in plan for keyword in ("Python", "Exchange"))
    assert with_fingerprints(create_documents_df(spark, [])).count() == 0


def test_cjk_text_is_tokenized_by_character(spark):
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=2000)))
    with_deletion, with_spaces = compute_similarities(
        spark, [(text, text[:900] + text[901:]), (text, " ".join(text))]
    )
    assert with_deletion > 0.9 and with_spaces == 1


def test_raises_when_text_exceeds_max_position(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "_POSITION", 2**5 - 1)
    with pytest.raises(PySparkException, match="too many units"):
        with_fingerprints(
            create_documents_df(spark, [(1, generate_text(1, 40))])
        ).collect()


@pytest.mark.parametrize("count", [0, 1, 300])
def test_edit_sensitivity_compares_with_edited_and_next_document(spark, count):
    doc_ids = [2**63 - 1, *range(1000, 0, -3)][:count] + [None] * (count > 1)
    texts = [generate_text(n // 2, 9) for n in range(len(doc_ids))]
    result_df = compute_edit_sensitivity(
        create_documents_df(spark, list(zip(doc_ids, texts))),
        lambda _, next_text: next_text,
    )
    next_texts = texts[1:] + texts[:1]
    columns = [
        "doc_id",
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    ]
    assert set(collect_rows(result_df, *columns)) == {
        (doc_id, reference_order_minhash(a), reference_order_minhash(b), a == b, a == b)
        for doc_id, a, b in zip(doc_ids, texts, next_texts)
    }
