"""Rankings, lead values and running totals that never sort a whole table or group in one task."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import col, cols, row_hash

_RANGES_PER_PARTITION = 16
_ROWS_PER_RANGE = 1_000_000
_MAX_RANGES = 60_000


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_by)).alias(rank_column)
    return df.orderBy(*order_by).limit(n).select(rank, "*")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle (for ``n`` up to 1,000), so a skewed group
    shuffles at most ``n`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*cols(group_by)).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def with_next(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``next``, a struct of the next row's ``order_by`` columns, or null for the last row.

    The order is ascending with nulls first and must have no ties. ``df`` is read more than
    once, so it should be materialized.
    """
    ranged_df, boundaries = _assign_ranges(df, order_by)
    range_window = Window.partitionBy("_range").orderBy(*cols(order_by))
    # Each boundary is an existing row's key, so it is the lead value for the previous range's last row.
    next_key = F.coalesce(
        F.lead(F.struct(*cols(order_by))).over(range_window),
        F.get(boundaries, F.col("_range")),
    )
    return ranged_df.withColumn("next", next_key).drop("_range")


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows. Same requirements as :func:`with_next`."""
    ranged_df, _ = _assign_ranges(df.withColumn("_weight", weight), order_by)
    # Only the first range can be empty, since every other range contains its lower boundary.
    weights = ranged_df.select("_range", "_weight").union(
        df.sparkSession.sql("SELECT 0, 0")
    )
    range_totals = weights.groupBy("_range").agg(F.sum("_weight").alias("_weight"))
    range_offset = F.sum("_weight").over(Window.orderBy("_range")) - F.col("_weight")
    # One entry per range, so at most 2 * _MAX_RANGES. Use an array lookup instead of a join,
    # because the optimizer expands a join key through every step of the binary search.
    entries = range_totals.select(
        F.struct("_range", range_offset.alias("offset")).alias("entry")
    )
    offsets = entries.agg(F.sort_array(F.collect_list("entry"))["offset"]).scalar()
    range_window = Window.partitionBy("_range").orderBy(*cols(order_by))
    local_totals = ranged_df.withColumn(
        "_within", F.sum("_weight").over(range_window) - F.col("_weight")
    )
    running_total = F.get(offsets, F.col("_range")) + F.col("_within")
    return local_totals.select(*cols(df.columns), running_total.alias(name))


def with_range_id(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Split rows by ``order_by`` into ranges of similar size and add an ascending range ID.

    Rows that tie share a range. ``df`` is read more than once, so it should be materialized.
    """
    ranged_df, _ = _assign_ranges(df, order_by)
    return ranged_df.withColumnRenamed("_range", name)


def gaps(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Find the missing integer ranges between adjacent values of ``column``, per ``by`` group.

    ``df`` must be materialized and have no nulls or duplicates. Returns ``first_missing`` and
    ``last_missing``, both inclusive.
    """
    pairs = with_next(df.select(*cols([*by, column])), [*by, column])
    value = col(column)
    next_value = F.col("next")[column]
    for name in by:
        pairs = pairs.filter(F.col("next")[name] == col(name))
    # Guard the subtraction against overflow: another group's value may be the minimum integer.
    last_missing = F.when(next_value > value, next_value - 1)
    return pairs.filter(last_missing > value).select(
        *cols(by),
        (value + 1).alias("first_missing"),
        last_missing.alias("last_missing"),
    )


def _assign_ranges(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return ``df`` with each row's range ID in ``_range``, along with the range boundaries.

    Boundaries are the keys whose hash is below a threshold, so ranges are of similar size for any
    key distribution. They depend only on the data, which keeps range IDs stable across task
    retries. Each row is assigned its range by a binary search over the boundaries.
    """
    row_count = max(df.count(), 1)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_ranges = min(
        max(_RANGES_PER_PARTITION * num_partitions, row_count // _ROWS_PER_RANGE),
        _MAX_RANGES,
    )
    threshold = min(2**64 * target_ranges // row_count - 2**63, 2**63 - 1)
    search_steps = (target_ranges + 4 * isqrt(target_ranges)).bit_length()

    sort_key = F.struct(*cols(order_by))
    sample = df.filter(row_hash(cols(order_by)) <= threshold)
    boundaries = sample.agg(
        F.slice(F.sort_array(F.collect_list(sort_key)), 1, 2**search_steps - 1)
    ).scalar()
    ranged_df = df.withColumn("_range", F.lit(0))
    for step in reversed(range(search_steps)):
        candidate_range = F.col("_range") + 2**step
        reaches_boundary = F.try_element_at(boundaries, candidate_range) <= sort_key
        ranged_df = ranged_df.withColumn(
            "_range",
            F.when(reaches_boundary, candidate_range).otherwise(F.col("_range")),
        )
    return ranged_df, boundaries
