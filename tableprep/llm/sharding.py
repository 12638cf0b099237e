"""Size-balanced sharding using sample-based range partitioning.

Records are ordered by a key. A size-weighted sample estimates the byte quantiles in that order,
which split the records into ranges much smaller than a shard. Exact range sizes are then computed,
and any range that is too large for a task, or would overflow a shard, is sampled and split again.
A shard consists of consecutive ranges, so no task ever processes a whole shard.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, count
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.frames import (
    MIN_LONG,
    array_literal,
    find_range_index,
    text_or_empty,
    deterministic_uniform,
    unwrap_row,
    wrap_row,
)
from tableprep.operators.joins import lookup
from tableprep.sources.scratch import materialize, temporary_tables

RECORD_OVERHEAD = 8
_RANGES_PER_SHARD = 64
_SAMPLES_PER_RANGE = 16
_MIN_SPLIT_PARTS = 4
_SORT_KEY_COLUMNS = ("key", "tie", "copy")

SortKey = tuple[int, int, int]


class _RangeStats(NamedTuple):
    rows: int = 0
    size: int = 0
    one_key: bool = True


def stored_size(text: str = "text") -> Column:
    """Return a text's size in UTF-8 bytes (zero if null) plus the size of its length prefix."""
    return F.octet_length(text_or_empty(text)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    key: Column,
    tie: Column,
    tolerance: float = 0.005,
    range_bytes: int = 1 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both zero-based and in ``key`` order.

    ``key`` is an integer, such as an id, a timestamp or a hash. Nulls sort first and a hash of
    ``tie`` breaks ties. Rows with equal keys share a shard unless they span a shard boundary and
    exceed the tolerance, in which case even exact duplicates are split. A null or non-positive
    ``size`` counts as 1. Each shard's size is within ``tolerance`` of the mean, or within the size
    of the largest row if that is greater. With too few rows, some shards stay empty. ``df`` is read
    twice.

    The driver holds a fixed number of sampled keys per range, and there are about 64 ranges per
    shard or one per ``range_bytes``.
    """
    if num_shards < 1 or range_bytes < 1:
        raise ValueError("shards and range_bytes must be positive")
    rows = wrap_row(
        df,
        key=F.coalesce(key.cast("bigint"), F.lit(MIN_LONG)),
        tie=F.xxhash64(tie),
        copy=F.lit(0).cast("bigint"),
        size=F.greatest(size.cast("bigint"), F.lit(1)),
    )
    with temporary_tables(df.sparkSession) as materialize_temp:
        key_sizes = materialize_temp(rows.drop("row"))
        duplicate_keys = key_sizes.groupBy("key", "tie").count().filter("count > 1")
        if not duplicate_keys.isEmpty():
            copy_id = F.when(
                F.col("count") > 1, F.monotonically_increasing_id()
            ).otherwise(0)
            numbered = lookup(
                rows, materialize_temp(duplicate_keys), ["key", "tie"]
            ).withColumn("copy", copy_id)
            rows = key_sizes = materialize(numbered.drop("count"))

        splitters: list[SortKey] = []
        for attempt in count():
            ranges = _compute_range_stats(key_sizes, splitters)
            split_counts = _find_oversized_ranges(
                ranges, num_shards, tolerance, range_bytes
            )
            if not split_counts:
                break
            random_value = deterministic_uniform(
                F.lit(seed), F.lit(attempt), F.struct(*_SORT_KEY_COLUMNS)
            )
            splitters = sorted(
                {
                    *splitters,
                    *_sample_splitters(
                        key_sizes, splitters, ranges, split_counts, random_value
                    ),
                }
            )

    shard_ids, slot_offsets = _assign_ranges_to_shards(ranges, num_shards)
    range_index = F.col("range")
    row_offset = (
        F.row_number().over(Window.partitionBy(range_index).orderBy(*_SORT_KEY_COLUMNS))
        - 1
    )
    return unwrap_row(
        _assign_ranges(rows, splitters),
        shard=array_literal(shard_ids, "int")[range_index],
        slot=array_literal(slot_offsets, "bigint")[range_index] + row_offset,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Each file holds consecutive slots, and the number of files per shard depends on its size.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_ranges(rows: DataFrame, splitters: Sequence[SortKey]) -> DataFrame:
    boundaries = [dict(zip(_SORT_KEY_COLUMNS, splitter)) for splitter in splitters]
    element_type = "struct<key: bigint, tie: bigint, copy: bigint>"
    return rows.withColumn(
        "range",
        find_range_index(F.struct(*_SORT_KEY_COLUMNS), boundaries, element_type),
    )


def _compute_range_stats(
    key_sizes: DataFrame, splitters: Sequence[SortKey]
) -> list[_RangeStats]:
    aggregates = (F.count("*"), F.sum("size"), F.min("key") == F.max("key"))
    stats_rows = (
        _assign_ranges(key_sizes, splitters).groupBy("range").agg(*aggregates).collect()
    )
    stats_by_range = {
        range_index: _RangeStats(*values) for range_index, *values in stats_rows
    }
    return [
        stats_by_range.get(range_index, _RangeStats())
        for range_index in range(len(splitters) + 1)
    ]


def _find_oversized_ranges(
    ranges: Sequence[_RangeStats], num_shards: int, tolerance: float, range_bytes: int
) -> dict[int, int]:
    """Map the index of each range that needs splitting to its target number of parts."""
    total_size = sum(stats.size for stats in ranges)
    target_size = min(total_size / (num_shards * _RANGES_PER_SHARD), range_bytes)
    split_counts = {}
    for range_index, (stats, end) in enumerate(
        zip(ranges, accumulate(r.size for r in ranges))
    ):
        if stats.rows < 2:
            continue
        spans_shards = (end - stats.size) * num_shards // total_size != (
            end * num_shards - 1
        ) // total_size
        if stats.size > 2 * target_size or (
            spans_shards and stats.size > tolerance * total_size / num_shards
        ):
            split_counts[range_index] = max(
                ceil(stats.size / target_size), _MIN_SPLIT_PARTS
            )
    return split_counts


def _sample_splitters(
    key_sizes: DataFrame,
    splitters: Sequence[SortKey],
    ranges: Sequence[_RangeStats],
    split_counts: Mapping[int, int],
    random_value: Column,
) -> Iterator[SortKey]:
    """Yield new splitters for the oversized ranges, using a size-weighted sample of their rows."""
    strides = [None] * len(ranges)
    for range_index, num_parts in split_counts.items():
        strides[range_index] = ranges[range_index].size / (
            num_parts * _SAMPLES_PER_RANGE
        )
    stride = array_literal(strides, "double")[F.col("range")]
    sample = _assign_ranges(key_sizes, splitters).filter(
        random_value * stride < F.col("size")
    )
    columns = (
        sample.select("range", *_SORT_KEY_COLUMNS, F.greatest("size", stride))
        .toArrow()
        .columns
    )

    weights = {range_index: Counter() for range_index in split_counts}
    for range_index, key, tie, copy_id, weight in zip(
        *[column.to_pylist() for column in columns]
    ):
        weights[range_index][
            (key, tie, copy_id) if ranges[range_index].one_key else (key,)
        ] += weight
    for range_index, key_weights in weights.items():
        for boundary in _weighted_quantiles(key_weights, split_counts[range_index]):
            yield (*boundary, MIN_LONG, MIN_LONG)[:3]


def _weighted_quantiles(
    weights: Mapping[tuple, float], num_parts: int
) -> Iterator[tuple]:
    """Yield boundaries for parts of similar weight, isolating any key heavy enough to fill a part."""
    part_weight = sum(weights.values()) / num_parts
    cumulative_weight = 0.0
    for key, weight in sorted(weights.items()):
        if (
            weight >= part_weight
            or (cumulative_weight + weight) // part_weight
            > cumulative_weight // part_weight
        ):
            yield key
        if weight >= part_weight and key[-1] < -MIN_LONG - 1:
            yield (*key[:-1], key[-1] + 1)
        cumulative_weight += weight


def _assign_ranges_to_shards(
    ranges: Sequence[_RangeStats], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and the slot of its first row."""
    total_size = max(sum(stats.size for stats in ranges), 1)
    shard_ids = []
    slot_offsets = []
    rows_per_shard = Counter()
    for stats, end in zip(ranges, accumulate(r.size for r in ranges)):
        shard = min(
            (2 * end - stats.size) * num_shards // (2 * total_size), num_shards - 1
        )
        shard_ids.append(shard)
        slot_offsets.append(rows_per_shard[shard])
        rows_per_shard[shard] += stats.rows
    return shard_ids, slot_offsets
