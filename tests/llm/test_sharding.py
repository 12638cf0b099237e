import random
import zlib
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from tableprep.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_rows, table


def shard(spark, rows, num_shards=6, partitions=3, **options):
    df = table(spark, rows, "id bigint, k bigint, bytes bigint").repartition(partitions)
    return sharding.assign_shards(
        df, num_shards, F.col("bytes"), F.col("k"), F.col("id"), **options
    )


def check(sharded_df, rows, num_shards=6):
    """Assert that each row is assigned once, slots are contiguous, keys are sorted and sizes are balanced."""
    assignments = sorted(collect_rows(sharded_df, "shard", "slot", "id", "k", "bytes"))
    assert to_multiset(row[2:] for row in assignments) == to_multiset(rows)
    counts, sizes = Counter(), Counter()
    for shard_id, slot, _, _, size in assignments:
        assert slot == counts[shard_id]
        counts[shard_id] += 1
        sizes[shard_id] += size
    assert [row[3] for row in assignments] == sorted(row[1] for row in rows)
    mean_size = sum(sizes.values()) / num_shards
    tolerance = max(0.005 * mean_size, *(row[2] for row in rows))
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard_id] - mean_size) <= tolerance for shard_id in range(num_shards)
    )
    return assignments


def test_shards_are_balanced_with_skewed_keys_and_sizes(spark):
    rng = random.Random(1)
    keys = [int(rng.expovariate(1) ** 6 * 1000) for _ in range(30_000)]
    rows = [
        (n, key, rng.randint(1, 20 if key < 500 else 400)) for n, key in enumerate(keys)
    ]
    assignments = check(shard(spark, rows), rows)
    assert check(shard(spark, rows, partitions=5), rows) == assignments


def test_splits_hot_key_and_colocates_small_groups(spark):
    rows = [(n, 1000 if n % 3 == 0 else n // 4, 10) for n in range(18_000)]
    shards_by_key = defaultdict(set)
    for shard_id, _, _, key, _ in check(shard(spark, rows), rows):
        shards_by_key[key].add(shard_id)
    assert len(shards_by_key.pop(1000)) >= 2 and {
        len(shard_ids) for shard_ids in shards_by_key.values()
    } == {1}


def test_splits_identical_rows_across_shards(spark):
    rows = [(7, 2**63 - 1, 10)] * 6000 + [(n, -(2**63) + n, 10) for n in range(3000)]
    check(shard(spark, rows), rows)


def test_handles_oversized_rows_and_fewer_rows_than_shards(spark):
    rows = [(n, n, 10**12 if n in (0, 900) else 1) for n in range(2000)]
    check(shard(spark, rows), rows)
    check(shard(spark, rows[1:3]), rows[1:3])
    assert shard(spark, []).count() == 0


def test_writes_edge_case_documents_to_shards_in_slot_order(spark, tmp_path):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    key = F.col("doc_id")
    sharded_df = sharding.assign_shards(
        docs_df, 3, sharding.stored_size(), key, F.col("text")
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(stored_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert preserves_conflicting_columns(stored_df)
    assert collect_rows(stored_df.filter("doc_id IS NULL"), "shard")[0] == (0,)
    first_slots_df = stored_df.select(
        "_metadata.file_path", F.col("slot") - F.col("_metadata.row_index")
    )
    assert first_slots_df.distinct().count() == len(stored_df.inputFiles())


def test_null_and_non_positive_sizes_count_as_one(spark):
    rows = [(n, n, [None, 0, -9, 1][n // 30]) for n in range(120)]
    assert sorted(collect_rows(shard(spark, rows), "id", "shard")) == [
        (n, n // 20) for n in range(120)
    ]


def test_sample_document_shards_match_global_sort_and_split(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    texts = {doc_id: text.encode() for doc_id, text in docs}

    def get_sort_key(doc_id):
        hash_inputs = (texts[doc_id], doc_id.to_bytes(8, "little", signed=True))
        return [xxhash.xxh64_intdigest(value, 42) ^ 2**63 for value in hash_inputs]

    result_df = queries.document_shards(spark, data_dir)
    assignments = sorted(
        collect_rows(result_df, "shard", "slot", "doc_id", "size", "text_crc32", "law")
    )
    sorted_ids = sorted(texts, key=get_sort_key)
    expected = [
        (doc_id, len(texts[doc_id]) + 8, zlib.crc32(texts[doc_id]), "bytes")
        for doc_id in sorted_ids
    ]
    assert [row[2:] for row in assignments] == expected
    mean_size = sum(row[1] for row in expected) / 24
    cumulative_size = 0
    for shard_id, _, _, size, _, _ in assignments:
        assert (
            shard_id - 0.005
            <= (cumulative_size + size / 2) / mean_size
            <= shard_id + 1.005
        )
        cumulative_size += size
