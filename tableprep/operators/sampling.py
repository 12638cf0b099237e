"""Deterministic random sampling that depends on the data and seed, not on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import cols, row_hash
from tableprep.operators.ordering import top_n_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], n: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``n`` rows per stratum, or all if fewer, adding its size as ``stratum_rows``.

    Each row gets an exponentially distributed arrival time and the ``n`` earliest are selected, so
    sampling is uniform. Duplicate rows need independent draws, but only their ``n`` earliest times
    matter. These order statistics are generated directly: among ``c`` duplicates, the interval
    between arrival ``i`` and the next is exponential with rate ``c - i``. Only the ``n`` distinct
    rows with the earliest first arrival can be selected, so only they need further draws.
    """
    columns = cols(df.columns)
    duplicate_count = F.col("_copies")
    draw_index = F.col("_draw")
    arrival_time = F.col("_time")

    def draw_interval(index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(row_hash(columns, seed, index), 12) + 0.5
        ) / 2.0**52
        return -F.log(uniform) / (duplicate_count - index)

    def select_earliest(arrivals_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            arrivals_df, strata, [arrival_time, *columns], n, "_place"
        )

    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    candidates_df = select_earliest(
        row_counts.withColumn("_time", draw_interval(F.lit(0).cast("bigint")))
    )
    draw_indices = F.sequence(F.lit(0), F.least(duplicate_count, F.lit(n)) - 1)
    draw_window = Window.partitionBy(*cols(strata), "_place").orderBy(draw_index)
    draws_df = candidates_df.withColumn("_draw", F.explode(draw_indices))
    sampled_df = select_earliest(
        draws_df.withColumn("_time", F.sum(draw_interval(draw_index)).over(draw_window))
    )

    stratum = F.struct(*cols(strata)).alias("_stratum")
    stratum_sizes = df.groupBy(stratum).agg(F.count("*").alias("stratum_rows"))
    return (
        sampled_df.select(stratum, *columns)
        .join(stratum_sizes, "_stratum")
        .select("stratum_rows", *columns)
    )
