"""Pack token pieces into as few training sequences as possible without splitting them further.

The whole corpus is treated as one bin packing problem. Only the length histogram is collected to
the driver, which plans how many sequences use each packing pattern. Pieces are then ranked by
length, and each rank maps to a slot in that plan. Token ids are excluded from the sort and streamed
through a hash join with the slot assignments, so no task has to hold them in memory.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import count
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import cols
from tableprep.llm.bin_packing import plan_bins
from tableprep.llm.frames import unwrap_row, wrap_row
from tableprep.operators.ordering import with_exclusive_running_total
from tableprep.sources.local import create_local_df
from tableprep.sources.scratch import materialize

_SORT_COLUMNS = ("length", "draw", "serial")
_PLAN_SCHEMA = "length bigint, first_rank bigint, places bigint, first_sequence bigint, bins bigint, at bigint"


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, seed: int = 0, copy: Column | None = None
) -> DataFrame:
    """Assign a sequence and offset to each row of :func:`~tableprep.llm.tokens.tokenize_into_pieces`.

    ``sequence_id`` is zero-based, and pieces are contiguous from ``offset`` 0 within a sequence.
    Pieces of equal length are shuffled using ``seed``, and each pattern's sequences are spread
    evenly over the id range. Duplicate rows each get a slot, and are shuffled independently if
    ``copy`` distinguishes them. Raises ``ValueError`` if any ``length`` is null or outside the range
    1 to ``capacity``.
    """
    length = F.col("length").cast("bigint")
    shuffle_key = F.xxhash64(F.lit(seed), *cols(["doc_id", "piece"]), F.lit(copy))
    row_id = F.monotonically_increasing_id()
    wrapped_df = materialize(
        wrap_row(pieces, length=length, draw=shuffle_key, serial=row_id)
    )
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(wrapped_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    ranked_df = with_exclusive_running_total(
        wrapped_df.select(*_SORT_COLUMNS), _SORT_COLUMNS, F.lit(1), "rank"
    )
    # The plan has only a few rows per distinct length, so its size is bounded by the capacity.
    plan_rows = list(_iter_rank_ranges(histogram, capacity))
    num_sequences = max(
        (first_id + num_bins for *_, first_id, num_bins, _ in plan_rows), default=1
    )
    plan_df = F.broadcast(create_local_df(pieces.sparkSession, plan_rows, _PLAN_SCHEMA))
    slot_index = F.col("rank") - F.col("first_rank")
    num_bins = F.col("bins")
    assignments_df = ranked_df.join(plan_df, "length").filter(
        (slot_index >= 0) & (slot_index < F.col("places"))
    )
    assignments_df = assignments_df.select(
        "serial",
        _permute_index(
            F.col("first_sequence") + slot_index % num_bins, num_sequences
        ).alias("sequence_id"),
        (F.col("at") + F.call_function("div", slot_index, num_bins) * length).alias(
            "offset"
        ),
    )
    packed_df = wrapped_df.join(assignments_df.hint("shuffle_hash"), "serial")
    return unwrap_row(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``length`` and ``boundaries``.

    Each boundary holds a piece's ``offset``, ``doc_id`` and ``piece``, for masking attention across
    documents. A sequence never has more pieces than tokens, so every group is small.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    sequences_df = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("members"), F.sum("length").alias("length")
    )
    ids = F.aggregate(
        F.col("members.ids"),
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, piece_ids),
    )
    boundaries = F.transform("members", lambda piece: piece.dropFields("ids"))
    return sequences_df.withColumns({"ids": ids, "boundaries": boundaries}).drop(
        "members"
    )


def _permute_index(index: Column, total: int) -> Column:
    """Permute indices in ``[0, total)`` with a golden-ratio stride to spread adjacent ones apart."""
    stride = next(
        n for n in count(round(total * (5**0.5 - 1) / 2)) if gcd(n, total) == 1
    )
    return (index.cast("decimal(19)") * stride % total).cast("bigint")


def _iter_rank_ranges(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a plan row for each length in each pattern, with the rank range assigned to its slots."""
    next_rank, cumulative_count = Counter(), 0
    for length in sorted(histogram):
        next_rank[length], cumulative_count = (
            cumulative_count,
            cumulative_count + histogram[length],
        )
    first_sequence = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, pieces_per_bin in pattern:
            yield length, next_rank[
                length
            ], pieces_per_bin * num_bins, first_sequence, num_bins, offset
            next_rank[length] += pieces_per_bin * num_bins
            offset += pieces_per_bin * length
        first_sequence += num_bins
