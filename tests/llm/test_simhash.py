import random
from itertools import combinations

import pytest
import xxhash

from tableprep.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_rows, table


def reference_simhash(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints):
    groups = [{n} for n in range(len(fingerprints))]
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[a]:
                groups[member] = groups[a]
    return groups


@pytest.fixture(scope="module")
def rows():
    """Return edge cases, exact duplicates and a chain of near duplicates with dissimilar endpoints."""
    words = generate_text(1, 600).split()
    edit_chain = []
    for step in range(40):
        words[step * 15] = "Edit"
        edit_chain.append((200 - step, " ".join(words)))
    duplicates = [
        (300 + n, generate_text(2).upper() if n % 2 else generate_text(2))
        for n in range(60)
    ]
    return [
        *(row[:2] for row in EDGE_CASE_ROWS),
        *edit_chain,
        *duplicates,
        (400, "two words"),
        (401, "a b c d"),
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows, no_broadcasts):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = brute_force_groups(fingerprints)
    xor_masks = [
        fingerprints[a] ^ fingerprints[b] for a, g in enumerate(groups) for b in g
    ]
    assert max(map(int.bit_count, xor_masks)) > 2
    min_ids = [
        min((rows[n][0] for n in g if rows[n][0] is not None), default=None)
        for g in groups
    ]
    expected = [
        (row[0], f"{value:016x}", min_id)
        for row, value, min_id in zip(rows, fingerprints, min_ids)
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert to_multiset(simhash.find_near_duplicate_groups(docs_df)) == to_multiset(
        expected
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected_ids = {
        id(group): min_id for group, min_id in zip(groups, min_ids)
    }.values()
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip(expected_ids)
    )
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_df
    )


@pytest.mark.parametrize(("distance", "limit"), [(0, 5), (2, 1000), (2, 12), (3, 150)])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, distance, limit):
    rng = random.Random(3)
    centres = [0, -1, rng.getrandbits(63)]
    flip_masks = [[-(2**63), *(1 << bit for bit in range(0, 63, 3))]] * 3
    fingerprints = set()
    for fingerprint, masks in list(zip(centres, flip_masks)) * 250:
        for bit in rng.sample(masks, rng.randint(0, 4)):
            fingerprint ^= bit
        fingerprints.add(fingerprint)
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    result_df = simhash.find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint bigint"), distance, limit
    )
    assert sorted(collect_rows(result_df)) == expected


def test_empty_input_produces_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
    )
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
