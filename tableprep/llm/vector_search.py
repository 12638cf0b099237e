"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is a table of segments (see :mod:`~tableprep.llm.bit_slices`) in numbered blocks. Queries
are also grouped into blocks, and a task searches a *tile*: one index block for one query block.
Neither side is broadcast or collected to the driver, and a task emits ``k`` rows per query.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col, total
from tableprep.llm.bit_slices import Segment
from tableprep.operators.ordering import top_n_per_group
from tableprep.sources.scratch import materialize

BLOCK_COMPONENTS = 2**21

_TILE_KEY_COLUMNS = ["block", "pack"]
_SEGMENT_COLUMNS = ("ids", "minima", "slices")
_HIT_COLUMNS = ("query", "query_id", "vec_id", "score")
_COMPONENT_LIMIT = 2.0**60
_MAX_TASKS = 100_000


def quantise_vectors(
    vectors: DataFrame,
    scale: float = 256,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each row's integer ``key`` as ``vec_id`` and its ``floor(scale * x)`` values as ``components``.

    Rows with a null key or vector, or a null or non-finite component, are dropped. Other columns
    are ignored. A quantised component that would exceed 60 bits raises an error.
    """
    values = col(vector).cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))

    def quantise(x: Column) -> Column:
        overflow_error = F.raise_error(
            f"a component is too large for the scale {scale}"
        )
        return F.when(
            F.abs(x * scale) < _COMPONENT_LIMIT, F.floor(x * scale)
        ).otherwise(overflow_error)

    components = F.transform(values, quantise)
    valid_rows = vectors.filter(col(key).isNotNull() & is_finite)
    return valid_rows.select(
        col(key).cast("bigint").alias("vec_id"), components.alias("components")
    )


def build_index(
    vectors: DataFrame, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Index the output of :func:`quantise_vectors`. The index can be stored and reused.

    Rows are partitioned evenly regardless of id or vector, with about ``block_components``
    components per block.
    """
    partitioned = vectors.repartition(_compute_num_blocks(vectors, block_components))
    segments = partitioned.mapInArrow(
        _build_segments, ", ".join(f"{name} binary" for name in _SEGMENT_COLUMNS)
    )
    return materialize(segments.withColumn("block", F.spark_partition_id()))


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the top ``k`` indexed rows by inner product for each query from :func:`quantise_vectors`.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with fewer than ``k`` rows if
    there are too few candidates. Ties go to the smaller id. With ``exclude_own``, rows with the
    query's id are excluded. Duplicate rows count as separate candidates or queries. Shorter vectors,
    including empty ones, are zero-padded. A returned score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_index_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(
        _compute_num_blocks(queries, block_components),
        ceil(parallelism / num_index_blocks),
    )
    numbered = materialize(queries.withColumn("query", F.monotonically_increasing_id()))
    query_blocks = numbered.groupBy(
        F.pmod(F.xxhash64("query"), F.lit(num_query_blocks)).alias("pack")
    ).agg(F.collect_list(F.struct("query", "vec_id", "components")).alias("queries"))

    def replicate(df: DataFrame, key_column: str, num_copies: int) -> DataFrame:
        copies = df.withColumn(
            key_column, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly instead of by data size.
        return copies.repartition(
            min(2 * num_index_blocks * num_query_blocks, _MAX_TASKS), *_TILE_KEY_COLUMNS
        ).hint("merge")

    tiles = replicate(index, "pack", num_query_blocks).join(
        replicate(query_blocks, "block", num_index_blocks), _TILE_KEY_COLUMNS
    )
    hits = tiles.select(*_SEGMENT_COLUMNS, "queries").mapInArrow(
        partial(_search_tiles, k, exclude_own),
        ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
    )
    top_hits = top_n_per_group(
        hits, ["query"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _compute_num_blocks(vectors: DataFrame, block_components: int) -> int:
    (num_components,) = vectors.agg(total(F.size("components") + 1)).first()
    return max(ceil(num_components / block_components), 1)


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one segment per distinct vector length in a block."""
    batches = list(batches)
    if not batches:
        return
    block = pa.Table.from_batches(batches)
    ids = block["vec_id"].to_numpy()
    vectors = block["components"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .reshape(len(row_indices), length)
        )
        serialized = Segment.of(ids[row_indices], matrix).to_bytes()
        yield pa.record_batch(
            [pa.array([part], pa.binary()) for part in serialized], _SEGMENT_COLUMNS
        )


def _search_tiles(
    k: int, exclude_own: bool, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        for *serialized, queries in zip(*batch.columns):
            segment, hits = (
                Segment.from_bytes(*(part.as_py() for part in serialized)),
                [],
            )
            row_ids, query_ids, vectors = queries.values.flatten()
            for row_id, query_id, vector in zip(
                row_ids.to_pylist(), query_ids.to_pylist(), vectors
            ):
                top_hits = segment.top(
                    vector.values.to_numpy(), k, query_id if exclude_own else None
                )
                hits += [(row_id, query_id, *hit) for hit in top_hits]
            if hits:
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*hits)],
                    _HIT_COLUMNS,
                )
