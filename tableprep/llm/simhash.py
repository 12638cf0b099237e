"""SimHash near-duplicate detection, using pigeonhole blocking to generate candidate pairs.

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint blocks,
so a join on blocks finds every such pair (Manku, Jain and Das Sarma, "Detecting near-duplicates for
web crawling", 2007). Fingerprints are deduplicated before the join. Oversized buckets are split
recursively on their remaining bits in the same way, so only small buckets are compared pairwise
and no match is missed.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col
from tableprep.llm.frames import apply_text_udf, unwrap_row, wrap_row
from tableprep.operators.clustering import connected_components
from tableprep.operators.joins import lookup, lookups
from tableprep.sources.scratch import Materializer, materialize, temporary_tables

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 100_000


def simhash(text: str, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer, or zero if it has no words.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle counts,
    including duplicates, and a text with too few words forms a single shingle. A bit is set if it
    is set in the XXH64 hash of more than half of the shingles.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``key``, hexadecimal ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum key in the connected component, null only if all its keys are
    null. Null and blank texts have fingerprint zero and so form a group. Sharing a key does not
    connect documents.
    """
    fingerprint = _fingerprint(text, shingle_words).alias("fingerprint")
    rows = materialize(docs.select(col(key).alias("key"), fingerprint))
    labels = _min_by_fingerprint(rows, F.col("key"), max_distance).drop("own")
    grouped = lookup(rows, materialize(labels), ["fingerprint"])
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        F.col("key").alias(key),
        fingerprint_hex.alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest key is kept. Nulls sort last and ties are broken arbitrarily.
    """
    # Materialize so the generated row ids are stable; they distinguish duplicate rows.
    row_id = F.monotonically_increasing_id()
    fingerprint = _fingerprint(text, shingle_words)
    rows = materialize(
        wrap_row(docs, key=col(key), serial=row_id, fingerprint=fingerprint)
    )
    sort_key = F.struct(F.col("key").isNull().alias("unnamed"), "key", "serial")
    minimums = _min_by_fingerprint(rows, sort_key, max_distance)
    retained_ids = minimums.filter(F.col("own") == F.col("least")).select(
        "least.serial"
    )
    return unwrap_row(
        rows.join(retained_ids.hint("shuffle_hash"), "serial", "left_semi")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Find pairs (``low``, ``high``) of distinct 64-bit ``fingerprint`` values within ``max_distance``.

    Buckets larger than ``max_bucket_size`` are split again before pairwise comparison. This setting
    affects the query plan, never the result.
    """
    with temporary_tables(fingerprints.sparkSession) as materialize_temp:
        entries = _build_candidate_buckets(
            fingerprints, max_distance, max_bucket_size, materialize_temp
        )
        low, high = F.col("low"), F.col("high")
        is_near_duplicate = (low < high) & (
            F.bit_count(low.bitwiseXOR(high)) <= max_distance
        )
        right = entries.toDF("bucket", "high").hint("merge")
        pairs = entries.toDF("bucket", "low").join(right, "bucket")
        return materialize(pairs.filter(is_near_duplicate).select(low, high).distinct())


def _fingerprint(text: str, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(partial(simhash, shingle_words=shingle_words), text, "bigint")


def _min_by_fingerprint(rows: DataFrame, value: Column, max_distance: int) -> DataFrame:
    """Return the minimum ``value`` for each fingerprint (``own``) and its component (``least``)."""
    fingerprint_mins = materialize(
        rows.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    edges = find_near_duplicate_pairs(fingerprint_mins, max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = fingerprint_mins.join(components.hint("merge"), "fingerprint")
    component_mins = members.groupBy("component").agg(F.min("own").alias("least"))
    labels = lookup(
        components, materialize(component_mins), ["component"], "inner"
    ).drop("component")
    labelled = fingerprint_mins.join(labels.hint("merge"), "fingerprint", "left")
    return labelled.withColumn("least", F.least("own", "least"))


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int, keep: Materializer
) -> DataFrame:
    """Return (``bucket``, ``fingerprint``) rows where every near-duplicate pair shares a bucket."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_blocks = max(max_distance + 1, 2)
    remaining_bits = 64
    finalized = []
    entries = fingerprints.select(
        F.lit(0).cast("bigint").alias("bucket"),
        "fingerprint",
        F.col("fingerprint").alias("rest"),
    )
    # Once too few bits remain to split, buckets are already small: members differ only in those bits.
    while width := remaining_bits // num_blocks:
        sub_buckets = F.inline(
            F.array(
                *[
                    _move_block_to_bucket_key(index, width)
                    for index in range(num_blocks)
                ]
            )
        )
        entries, remaining_bits = (
            entries.select("fingerprint", sub_buckets),
            remaining_bits - width,
        )
        bucket_sizes = entries.groupBy("bucket").count()
        oversized_buckets = keep(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        small, large = lookups(
            entries, oversized_buckets, ["bucket"], ["left_anti", "left_semi"]
        )
        finalized.append(small)
        entries = keep(large)
    parts = [part.select("bucket", "fingerprint") for part in [*finalized, entries]]
    return reduce(DataFrame.union, parts)


def _move_block_to_bucket_key(index: int, width: int) -> Column:
    """Hash one block of ``rest`` into the bucket key and remove it, shifting the higher bits down."""
    rest, start = F.col("rest"), index * width
    shifted = F.shiftrightunsigned(rest, start)
    high_bits = F.shiftleft(F.shiftrightunsigned(shifted, width), start)
    return F.struct(
        F.xxhash64("bucket", F.lit(index), shifted.bitwiseAND(2**width - 1)).alias(
            "bucket"
        ),
        high_bits.bitwiseOR(rest.bitwiseAND(2**start - 1)).alias("rest"),
    )
