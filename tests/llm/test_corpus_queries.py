"""Test full corpus query results against Python references, and invariants shared by all operators."""

import base64
import hashlib
import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableprep.llm import language, mixing, queries, sharding, simhash
from tableprep.llm.chat_format import format_chats
from tableprep.llm.html_extraction import extract_main_text
from tableprep.llm.order_minhash import with_fingerprints
from tableprep.llm.packing import pack_pieces
from tests.llm.corpus import create_documents_df, generate_text, spark_hash
from tests.llm.test_mixing import reference_quantile
from tests.support import to_multiset, collect_rows

OPERATORS = {
    "turns": lambda df: format_chats(df, "text"),
    "copy": lambda df: mixing.replicate_documents(
        df, mixing.compute_repetition_rates(df)
    ),
    "fingerprint": with_fingerprints,
    "score": lambda df: language.identify_language(
        df, language.train_language_model(df)
    ),
    "n_chars": lambda df: extract_main_text(df, "text"),
    "shard": lambda df: sharding.assign_shards(
        df, 2, F.lit(1), F.col("doc_id"), F.lit(0)
    ),
    "offset": lambda df: pack_pieces(
        df.withColumns({"piece": F.lit(0), "length": F.lit(9)})
    ),
}


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.01"


def sample(spark, folder, table_name, *columns):
    return collect_rows(spark.read.parquet(f"{folder}/{table_name}.parquet"), *columns)


def test_source_mix_matches_per_document_poisson_sampling(spark, folder):
    docs = sample(spark, folder, "documents", "doc_id", "source", "text")
    source_sizes = Counter()
    for _, source, text in docs:
        source_sizes[source] += len(text) + 1
    scale, expected = (
        source_sizes.total() / sum(map(math.sqrt, source_sizes.values())),
        [],
    )
    for doc_id, source, _ in docs:
        doc_hash = (spark_hash((0, 4), (doc_id, 8), (0, 4), (1, 4)), 8)
        probability = ((spark_hash(doc_hash) >> 12) + 0.5) / 2**52
        copies = reference_quantile(
            probability, scale / math.sqrt(source_sizes[source])
        )
        expected += [
            (spark_hash(doc_hash, (copy, 8)) ^ 2**63, doc_id, copy)
            for copy in range(copies)
        ]
    actual = collect_rows(queries.source_mix(spark, folder), "doc_id", "copy")
    assert actual == [row[1:] for row in sorted(expected)]


def test_packed_pieces_match_tokenizer_ids_and_are_contiguous(spark, folder):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = []
    for doc_id, text in sample(spark, folder, "documents", "doc_id", "text"):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc_id, piece, start, len(piece_tokens), checksum))
    columns = [
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    ]
    actual = sorted(collect_rows(queries.packed_pieces(spark, folder), *columns))
    sequence_lengths = Counter()
    assert to_multiset(row[2:] for row in actual) == to_multiset(expected)
    for sequence_id, offset, *_, length, _ in actual:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert list(sequence_lengths) == list(
        range(math.ceil(sequence_lengths.total() / 2048))
    )


def test_archives_contain_every_page_with_its_digest(spark, folder):
    ids_by_payload, expected = defaultdict(list), []
    for page_id, html in sample(spark, folder, "pages", "page_id", "html"):
        ids_by_payload[html.encode()].append(page_id)
    for payload, page_ids in ids_by_payload.items():
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        *duplicate_ids, canonical_id = sorted(page_ids)
        expected += [
            (page_id, *size_and_digest, "revisit", canonical_id)
            for page_id in duplicate_ids
        ]
        expected.append((canonical_id, *size_and_digest, "response", None))
    assert to_multiset(queries.archived_pages(spark, folder)) == to_multiset(expected)


def test_simhash_groups_match_all_pairs_comparison(spark, folder):
    actual = collect_rows(queries.simhash_groups(spark, folder))
    docs = sample(spark, folder, "documents", "doc_id", "text")
    hashes = {doc_id: simhash.simhash(text) % 2**64 for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in hashes}
    for a, b in combinations(hashes, 2):
        if (hashes[a] ^ hashes[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    assert to_multiset(actual) == to_multiset(
        (doc_id, f"{hashes[doc_id]:016x}", min(groups[doc_id])) for doc_id in hashes
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_output_column_overwrites_existing_column(spark, added):
    docs_df = create_documents_df(spark, [(n, generate_text(n, 9)) for n in range(9)])
    result_df = OPERATORS[added](docs_df.withColumn(added, F.lit("mine")))
    assert result_df.columns.count(added) == 1 and ("mine",) not in collect_rows(
        result_df, added
    )
