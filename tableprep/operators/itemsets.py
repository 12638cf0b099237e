"""Frequent itemset mining.

Item combinations are never materialized per owner. Each task counts them for its own partition
of owners in numpy and emits one partial count per combination.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.joins import lookup
from tableprep.sources.scratch import Materializer, materialize, temporary_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_CHUNK = 2_000_000
_ROWS_PER_BATCH = 100_000
_COUNTS_SCHEMA = "items array<bigint>, holders bigint"


def frequent_sets(
    owner_items: DataFrame,
    min_support: int,
    max_size: int,
    sets_per_page: int = 100_000,
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items shared by at least ``min_support`` owners.

    ``owner_items`` is a materialized table of distinct, non-null ``owner`` and ``item`` (string)
    pairs. Returns ``items`` in ascending order and their support count, ``holders``.

    Itemsets grow by one item per pass, since a frequent itemset must have a frequent prefix
    (Agrawal and Srikant's Apriori). Prefixes stay on the cluster, co-located with the baskets
    that contain their first item. Tasks read them one page at a time to keep memory bounded.
    Items are encoded as integer IDs, so string length does not affect the cost.
    """
    is_frequent = F.col("holders") >= min_support
    frequent_items = (
        owner_items.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .filter(is_frequent)
    )
    # Materialize to keep the IDs stable. Any item ordering works for extending itemsets.
    frequent_items = materialize(
        frequent_items.withColumn("number", F.monotonically_increasing_id())
    )
    item_ids = frequent_items.drop("holders")
    levels = [frequent_items.select(F.array("number").alias("items"), "holders")]

    def add_level(partial_counts: DataFrame) -> None:
        totals = partial_counts.groupBy("items").agg(F.sum("holders").alias("holders"))
        levels.append(materialize(totals.filter(is_frequent)))

    with temporary_tables(owner_items.sparkSession) as keep:
        # Keeping only frequent items bounds the basket size, however many items an owner has.
        encoded = lookup(owner_items, item_ids, ["item"], "inner")
        basket = F.sort_array(F.collect_list("number")).alias("basket")
        baskets = keep(
            encoded.groupBy("owner").agg(basket).filter(F.size("basket") > 1)
        )
        if max_size > 1:
            add_level(baskets.select("basket").mapInArrow(_count_pairs, _COUNTS_SCHEMA))
        if max_size > 2:
            suffixes, shard_counts = _shard_basket_suffixes(baskets, levels[-1], keep)
            while len(levels) < max_size and not levels[-1].isEmpty():
                count_support = partial(_count_extensions, len(levels), sets_per_page)
                add_level(
                    _colocate_suffixes_and_sets(
                        suffixes, shard_counts, levels[-1]
                    ).mapInArrow(count_support, _COUNTS_SCHEMA)
                )
    return _decode_items(reduce(DataFrame.union, levels), item_ids)


def _decode_items(itemsets: DataFrame, item_ids: DataFrame) -> DataFrame:
    exploded = itemsets.select(
        F.col("items").alias("set"), "holders", F.explode("items").alias("number")
    )
    decoded = lookup(exploded, item_ids, ["number"], "inner").groupBy("set", "holders")
    return decoded.agg(F.sort_array(F.collect_list("item")).alias("items")).select(
        "items", "holders"
    )


def _shard_basket_suffixes(
    baskets: DataFrame, pairs: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return basket suffixes whose first item starts a frequent pair, and shard counts per item.

    Suffixes with the same ``first`` item are split into ``shares`` shards of at most roughly one
    chunk each, so that a common item is spread across many tasks.
    """
    exploded = baskets.select(
        "owner", "basket", F.posexplode("basket").alias("at", "first")
    )
    items = F.slice("basket", F.col("at") + 1, F.size("basket") - F.col("at")).alias(
        "items"
    )
    suffixes = exploded.select("owner", "first", items).filter(F.size("items") > 2)
    sizes = keep(suffixes.groupBy("first").agg(F.sum(F.size("items")).alias("size")))
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items_per_partition = (sizes.agg(F.sum("size")).first()[0] or 1) / num_partitions
    num_shards = F.ceil(
        F.col("size") / min(items_per_partition, _ITEMS_PER_CHUNK)
    ).alias("shares")
    first_items = pairs.select(F.col("items")[0].alias("first")).distinct()
    shard_counts = keep(
        sizes.join(first_items, "first", "left_semi").select("first", num_shards)
    )
    shard = F.pmod(F.xxhash64("owner"), F.col("shares")).alias("share")
    return (
        lookup(suffixes, shard_counts, ["first"], "inner").select(
            "first", shard, "items"
        ),
        shard_counts,
    )


def _colocate_suffixes_and_sets(
    suffixes: DataFrame, shard_counts: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Partition and sort so each shard of suffixes precedes the itemsets with its first item."""
    itemsets = itemsets.select(F.col("items")[0].alias("first"), "items")
    shard = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    itemsets = lookup(itemsets, shard_counts, ["first"], "inner").select(
        "first", shard, "items", F.lit(True)
    )
    rows = suffixes.withColumn("is_set", F.lit(False)).union(itemsets)
    sort_keys = ["first", "share", "is_set", F.when(F.col("is_set"), F.col("items"))]
    return rows.repartition("first", "share").sortWithinPartitions(*sort_keys)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for baskets in _coalesce_batches(batches):
        yield from _count_prefix_extensions(
            baskets, zip(pc.unique(baskets.flatten()).to_pylist()), 1
        )


def _count_extensions(
    length: int, sets_per_page: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(_iter_shard_runs(batches), key=lambda run: run[0]):
        suffixes = []
        for is_set, group in groupby(runs, key=lambda run: run[1]):
            arrays = (items for _, _, items in group)
            if not is_set:
                suffixes = list(arrays)
            elif suffixes:
                pages = (
                    items.slice(start, sets_per_page).to_pylist()
                    for items in arrays
                    for start in range(0, len(items), sets_per_page)
                )
                yield from _count_prefix_extensions(
                    pa.concat_arrays(suffixes), chain.from_iterable(pages), length
                )


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, pa.ListArray]]:
    """Yield (shard key, ``is_set``, ``items``) for each run of rows with the same key and flag."""
    for batch in filter(len, batches):
        keys = [batch.column(name) for name in ("first", "share", "is_set")]
        key_changed = reduce(pc.or_, (pc.not_equal(key[1:], key[:-1]) for key in keys))
        run_starts = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *run_starts.tolist(), len(batch)]):
            first_item, shard, is_set = (key[start].as_py() for key in keys)
            yield (first_item, shard), is_set, batch.column("items")[start:end]


def _count_prefix_extensions(
    baskets: pa.ListArray, prefixes: Iterable, length: int
) -> Iterator[pa.RecordBatch]:
    """Count the baskets containing each itemset formed by a prefix and one greater item.

    Baskets and prefixes must each be in ascending order, and every prefix has ``length`` items.
    """
    encoded = pc.dictionary_encode(baskets.flatten())
    item_to_code = {
        item: code for code, item in enumerate(encoded.dictionary.to_pylist())
    }
    codes = encoded.indices.to_numpy()
    sizes = pc.list_value_length(baskets).to_numpy()
    basket_ends = np.repeat(np.cumsum(sizes), sizes)

    def get_suffix_positions(positions: np.ndarray) -> np.ndarray:
        """Return all positions that follow each given position within its basket."""
        lengths = basket_ends[positions] - positions - 1
        starts = positions + 1 - (np.cumsum(lengths) - lengths)
        return np.repeat(starts, lengths) + np.arange(lengths.sum())

    def iter_extensions(
        prefix_group: Iterable, path: list[int], positions: np.ndarray
    ) -> Iterator:
        """Yield extension counts, given the ``positions`` after ``path`` in matching baskets."""
        if len(path) == length:
            items, support = np.unique(codes[positions], return_counts=True)
            yield np.column_stack([np.tile(path, (len(items), 1)), items]), support
            return
        positions = positions[np.argsort(codes[positions], kind="stable")]
        sorted_codes = codes[positions]
        for item, subgroup in groupby(
            prefix_group, key=lambda prefix: prefix[len(path)]
        ):
            code = sorted_codes.dtype.type(item_to_code.get(item, -1))
            start, end = np.searchsorted(sorted_codes, (code, code + 1))
            if end > start:
                yield from iter_extensions(
                    subgroup, [*path, code], get_suffix_positions(positions[start:end])
                )

    yield from _as_batches(
        iter_extensions(prefixes, [], np.arange(len(codes))), encoded.dictionary
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Concatenate Arrow batches to amortize the fixed per-prefix cost over many baskets."""
    buffer, num_items = [], 0
    for batch in batches:
        buffer.append(batch.column("basket"))
        num_items += len(buffer[-1].flatten())
        if num_items >= _ITEMS_PER_CHUNK:
            yield pa.concat_arrays(buffer)
            buffer, num_items = [], 0
    if num_items:
        yield pa.concat_arrays(buffer)


def _as_batches(
    itemset_counts: Iterator, dictionary: pa.Array
) -> Iterator[pa.RecordBatch]:
    while True:
        chunks, num_rows = [], 0
        for chunk in itemset_counts:
            chunks.append(chunk)
            num_rows += len(chunk[1])
            if num_rows >= _ROWS_PER_BATCH:
                break
        if not num_rows:
            return
        itemsets, support = map(np.concatenate, zip(*chunks))
        offsets = np.arange(0, itemsets.size + 1, itemsets.shape[1], dtype=np.int32)
        items = pa.ListArray.from_arrays(offsets, dictionary.take(itemsets.ravel()))
        yield pa.record_batch(
            [items, pa.array(support, pa.int64())], ["items", "holders"]
        )
