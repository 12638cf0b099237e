"""Sequential pattern counting over blocks of short histories, without shuffling match state.

A block is one row of arrays with an entry per event, sorted by owner and time: the item ID
(``number``), the offset just past the owner's events at that time (``after``), and the exclusive
end offset of the owner's history (``end``).
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SCHEMA = (
    "block bigint, number array<bigint>, after array<bigint>, end array<bigint>"
)
_COUNTS_SCHEMA = pa.schema(
    {"prefix": pa.int64(), "number": pa.int64(), "followers": pa.int64()}
)
_VALUE_COUNTS_SCHEMA = pa.schema({"values": pa.int64(), "counts": pa.int64()})
_STEPS_AT_ONCE = 2**18


def partition_into_blocks(events: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition events (``owner``, ``number``, ``time``) by owner into packed blocks."""
    events = events.withColumn("block", F.pmod(F.xxhash64("owner"), F.lit(num_blocks)))
    window = Window.partitionBy("block")
    events = events.withColumn(
        "instant", F.dense_rank().over(window.orderBy("owner", "time"))
    )
    events = events.withColumn("history", F.dense_rank().over(window.orderBy("owner")))
    ranked = events.select("block", "history", "instant", "number")
    return ranked.groupBy("block").applyInArrow(_pack_events, _BLOCK_SCHEMA)


def count_extensions(
    histories: DataFrame, num_blocks: int, patterns: DataFrame, length: int
) -> DataFrame:
    """Count per-block support (``followers``) for each ``prefix`` of ``length`` plus a ``number``.

    ``patterns`` holds the frequent patterns up to ``length``; each ``list`` extends its ``prefix``
    by one item (``number``). A frequent pattern is still frequent without its first item, so only
    items that end one of the longest patterns are counted.
    """
    block_ids = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1))
    ).alias("block")
    patterns = patterns.select(block_ids, "length", "prefix", "number", "list")
    num_partitions = int(
        histories.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (histories, patterns)
    )

    def count_block(block: pa.Table, block_patterns: pa.Table) -> pa.Table:
        return (
            _count_block_extensions(block, block_patterns, length)
            if len(block)
            else _COUNTS_SCHEMA.empty_table()
        )

    return left.cogroup(right).applyInArrow(
        count_block, from_arrow_schema(_COUNTS_SCHEMA)
    )


def _pack_events(events: pa.Table) -> pa.Table:
    events = events.sort_by("instant")
    ranks = {"after": events["instant"].to_numpy(), "end": events["history"].to_numpy()}
    columns = {
        "block": [events["block"][0].as_py()],
        "number": [events["number"].to_numpy()],
    }
    return pa.table(
        columns
        | {name: [rank.searchsorted(rank, "right")] for name, rank in ranks.items()}
    )


def _count_block_extensions(
    block: pa.Table, patterns: pa.Table, length: int
) -> pa.Table:
    """Count pattern extensions in one block using batched, depth-first prefix projection."""
    item_ids, next_offsets, end_offsets = (
        block[name][0].values.to_numpy() for name in ("number", "after", "end")
    )
    unique_ids, codes = np.unique(item_ids, return_inverse=True)
    num_events = len(codes)
    num_items = len(unique_ids)
    item_order = np.argsort(codes, kind="stable")
    occurrence_keys = codes[item_order] * num_events + item_order
    is_last = np.append(
        (np.diff(codes[item_order]) != 0) | (np.diff(end_offsets[item_order]) != 0),
        True,
    )
    last_positions = np.sort(item_order[is_last])

    # For each length, store the pattern keys and each owner's last occurrence of their final items.
    levels = []
    prefixes = pa.array([None], pa.int64())
    for prefix_length in range(length):
        level = patterns.filter(
            (pc.field("length") == prefix_length + 1)
            & pc.field("number").isin(unique_ids)
        )
        level = level.filter(pc.is_in(level["prefix"], prefixes))
        final_codes = unique_ids.searchsorted(level["number"].to_numpy())
        keys = (
            pc.index_in(level["prefix"], prefixes).to_numpy().astype(np.int64)
            * num_items
            + final_codes
        )
        levels.append(
            (
                pa.array(keys),
                last_positions[np.isin(codes[last_positions], final_codes)],
            )
        )
        prefixes = level["list"].combine_chunks()
    candidate_ids = patterns.filter(pc.field("length") == length)["number"].to_numpy()
    levels.append(
        (None, last_positions[np.isin(item_ids[last_positions], candidate_ids)])
    )

    history_ends = np.unique(end_offsets)
    stack = [
        (
            0,
            np.zeros(len(history_ends), np.int64),
            np.append(0, history_ends[:-1]),
            history_ends,
        )
    ]
    counts = pa.table({"values": [], "counts": []}, _VALUE_COUNTS_SCHEMA)
    while stack:
        depth, prefix_idx, start, stop = stack.pop()
        keys, candidates = levels[depth]
        candidate_offsets = np.append(
            0, np.bincount(candidates, minlength=num_events).cumsum()
        )
        first_candidate = candidate_offsets[start]
        num_candidates = candidate_offsets[stop] - candidate_offsets[start]
        running_totals = num_candidates.cumsum()
        batch_size = max(int(running_totals.searchsorted(_STEPS_AT_ONCE)), 1)
        if batch_size < len(prefix_idx):
            stack.append(
                (depth, prefix_idx[batch_size:], start[batch_size:], stop[batch_size:])
            )
        parent_idx = np.repeat(
            np.arange(len(num_candidates[:batch_size])), num_candidates[:batch_size]
        )
        next_codes = codes[candidates][
            np.arange(len(parent_idx))
            + (first_candidate - running_totals + num_candidates)[parent_idx]
        ]
        extension_keys = pa.array(prefix_idx[parent_idx] * num_items + next_codes)
        if keys is None:
            batch_counts = pa.table(
                pc.value_counts(extension_keys).flatten(), schema=_VALUE_COUNTS_SCHEMA
            )
            by_key = pa.concat_tables([counts, batch_counts]).group_by(
                "values", use_threads=False
            )
            counts = by_key.aggregate([("counts", "sum")]).rename_columns(
                _VALUE_COUNTS_SCHEMA.names
            )
            continue
        pattern_idx = pc.index_in(extension_keys, keys).fill_null(-1).to_numpy()
        (matched,) = np.nonzero(pattern_idx >= 0)
        if len(matched):
            event_idx = item_order[
                occurrence_keys.searchsorted(
                    next_codes[matched] * num_events + start[parent_idx[matched]]
                )
            ]
            stack.append(
                (
                    depth + 1,
                    pattern_idx[matched].astype(np.int64),
                    next_offsets[event_idx],
                    end_offsets[event_idx],
                )
            )
    prefix_idx, next_codes = np.divmod(counts["values"].to_numpy(), num_items)
    return pa.table(
        [prefixes.take(prefix_idx), unique_ids[next_codes], counts["counts"]],
        schema=_COUNTS_SCHEMA,
    )
