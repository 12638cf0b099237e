"""Exact weighted co-occurrence counts for pairs of items with the same owner.

The counts are a sparse product of the owner-item matrix with its transpose. Each task computes it
in NumPy in bounded chunks and emits partial sums instead of one row per owner and pair.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.sources.scratch import Materializer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_BLOCK = 256
_PAIRS_PER_CHUNK = 1_000_000


def pair_weights(
    basket_items: DataFrame, keep: Materializer, squares: bool = True
) -> DataFrame:
    """Sum ``weight`` and its ``squares`` over the common owners of items ``number`` < ``other``.

    ``basket_items`` is unique on ``owner`` and ``number``, with the owner's integer ``weight`` and
    basket ``size``. Large baskets are split into blocks and self-joined, which spreads the work of
    counting all their pairs across tasks. Without ``squares``, weights may be up to 2^40.
    """
    block_id = F.pmod(
        F.xxhash64("number"), F.ceil(F.col("size") / _ITEMS_PER_BLOCK)
    ).alias("block")
    blocks = basket_items.groupBy("owner", "size", "weight", block_id).agg(
        F.collect_list("number").alias("a")
    )
    blocks = keep(blocks)
    small_baskets = blocks.filter(F.col("size") <= _ITEMS_PER_BLOCK).select(
        "weight", "a", "a"
    )
    large_baskets = blocks.filter(F.col("size") > _ITEMS_PER_BLOCK)
    block_pairs = large_baskets.join(
        large_baskets.select("owner", F.col("a").alias("b")), "owner"
    )
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_pairs = block_pairs.select("weight", "a", "b").repartition(num_partitions)
    partial_sums = block_pairs.union(small_baskets).mapInArrow(
        partial(_sum_pairs, _PAIRS_PER_CHUNK),
        "number bigint, other bigint, weight bigint, squares bigint",
    )
    names = ["weight", "squares"] if squares else ["weight"]
    totals = [
        F.sum(F.col(name).cast("decimal(19)")).cast("double").alias(name)
        for name in names
    ]
    return partial_sums.groupBy("number", "other").agg(*totals)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair from :func:`pair_weights` in both directions without recomputing it."""
    both_directions = (
        "inline(array(struct(number, other), struct(other AS number, number AS other)))"
    )
    return pairs.selectExpr(both_directions, *pairs.drop("number", "other").columns)


def _sum_pairs(
    pairs_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_counts = _list_lengths(batch["a"]) * _list_lengths(batch["b"])
        _, starts = np.unique(
            (np.cumsum(pair_counts) - pair_counts) // pairs_per_chunk, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield from _sum_cross_pairs(batch.slice(start, end - start)).to_batches()


def _sum_cross_pairs(blocks: pa.RecordBatch) -> pa.Table:
    """Aggregate the pairs ``number`` < ``other`` in each row's cross product of ``a`` and ``b``."""
    a_sizes = _list_lengths(blocks["a"])
    b_sizes = _list_lengths(blocks["b"])
    pairs_per_item = np.repeat(b_sizes, a_sizes)
    offsets = np.repeat(np.cumsum(b_sizes), a_sizes) - np.cumsum(pairs_per_item)
    left_ids = np.repeat(blocks["a"].flatten().to_numpy(), pairs_per_item)
    right_ids = (
        blocks["b"]
        .flatten()
        .to_numpy()[np.repeat(offsets, pairs_per_item) + np.arange(len(left_ids))]
    )
    weights = np.repeat(blocks["weight"].to_numpy(), a_sizes * b_sizes)
    names = ["number", "other", "weight", "squares"]
    pairs = pa.table([left_ids, right_ids, weights, weights**2], names).filter(
        left_ids < right_ids
    )
    totals = pairs.group_by(names[:2], use_threads=False).aggregate(
        [(n, "sum") for n in names[2:]]
    )
    return totals.select(
        ["number", "other", "weight_sum", "squares_sum"]
    ).rename_columns(names)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)
