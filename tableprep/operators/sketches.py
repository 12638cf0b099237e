"""Estimates from mergeable sketches, using one scan and a shuffle independent of table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import explode_rows, col, cols, row_hash, total
from tableprep.functions.times import from_micros, truncate_to_month, to_micros
from tableprep.operators.joins import lookup

# 2^15 HyperLogLog registers: a standard error of 0.6%, and exact counts for small sets.
_LOG_REGISTERS = 15
# A KLL sketch of this size has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384
# Counters per reported value in a frequent-items sketch. Keeps the count error below a tenth of
# the frequency threshold.
_COUNTERS_PER_ITEM = 100
# A theta sketch of 2^16 hashes is exact up to that many values. Beyond that, the standard error
# is 0.4% of the union size for the union, and less for any subset of it.
_LOG_THETA_ENTRIES = 16


def distinct_sketch(value: Column) -> Column:
    """Aggregate values of any type into a HyperLogLog sketch, counting null as a distinct value."""
    return F.hll_sketch_agg(row_hash([value]), _LOG_REGISTERS)


def approx_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``present``) and approximate distinct count."""
    columns = cols(df.columns)
    counts = df.agg(
        F.array(*map(F.count, columns)).alias("present"),
        F.array(*[F.hll_sketch_estimate(distinct_sketch(c)) for c in columns]).alias(
            "distinct"
        ),
    )
    return counts.select(
        explode_rows(
            {
                "column_name": name,
                "present": F.col("present")[position],
                "approx_distinct": F.col("distinct")[position],
            }
            for position, name in enumerate(df.columns)
        )
    )


def monthly_sketches(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Return the row count ``n`` and a distinct-value ``sketch`` (at most 32 KB) per ``month``."""
    non_null = df.filter(col(time_col).isNotNull() & col(value_col).isNotNull())
    return non_null.groupBy(truncate_to_month(col(time_col)).alias("month")).agg(
        F.count("*").alias("n"), distinct_sketch(col(value_col)).alias("sketch")
    )


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_sketches` into monthly, yearly and overall distinct estimates."""
    year = F.format_string("%04d", F.year("month"))
    month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch", True))
    metrics = [total("n").alias("n"), estimate.alias("approx_distinct")]
    periods = sketches.select(
        explode_rows(
            [{"grain": "month", "period": month}, {"grain": "year", "period": year}]
        ),
        "n",
        "sketch",
    )
    overall = sketches.agg(
        F.lit("total").alias("grain"), F.lit("all").alias("period"), *metrics
    )
    return periods.groupBy("grain", "period").agg(*metrics).unionByName(overall)


def approx_time_percentiles(
    df: DataFrame, time_col: str, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the group's row count ``n`` and an approximate timestamp per group and ``pct``.

    The sketch stores integers, so every result occurs in the input. ``percentile_approx`` uses
    doubles, which lose microsecond precision far from the epoch and could return other timestamps.
    """
    sketch = F.kll_sketch_agg_bigint(to_micros(col(time_col)), _QUANTILE_SKETCH_SIZE)
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    groups = (
        df.filter(col(time_col).isNotNull())
        .groupBy(col(group_col))
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_get_quantile_bigint(sketch, ranks).alias("at"),
        )
    )
    return groups.select(col(group_col), "n", F.posexplode("at")).select(
        col(group_col),
        F.get(F.lit(list(percentiles)), F.col("pos")).alias("pct"),
        "n",
        from_micros(F.col("col")).alias("approx_time"),
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return values that account for at least ``min_support`` of their column's non-null rows.

    There are no false negatives. Values just below the threshold may be included, but none below
    half of it.
    """
    max_items = int(2 / min_support)
    cells = df.select(
        explode_rows(
            {"column_name": name, "item": col(name).cast("string")} for name in columns
        )
    )
    top_k = F.expr(
        f"approx_top_k(item, {max_items}, {max_items * _COUNTERS_PER_ITEM // 2})"
    )
    per_column = cells.dropna().groupBy("column_name")
    counts = per_column.agg(F.count("*").alias("present"), top_k.alias("top"))
    items = counts.select("column_name", F.inline("top"), "present")
    frequent = items.filter(F.col("count") >= 0.75 * min_support * F.col("present"))
    return frequent.withColumnRenamed("count", "approx_n")


def set_sketches(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's row count ``n`` and a theta ``sketch`` (at most 1 MB) of its values.

    A theta sketch retains the smallest hashes, so unlike HyperLogLog it supports intersection
    and difference. Rows with a null group or value are excluded.
    """
    non_null = df.filter(col(group_col).isNotNull() & col(value_col).isNotNull())
    sketch = F.theta_sketch_agg(row_hash([col(value_col)]), _LOG_THETA_ENTRIES)
    return non_null.groupBy(col(group_col)).agg(
        F.count("*").alias("n"), sketch.alias("sketch")
    )


def merge_set_sketches(sketches: DataFrame, group_col: str) -> DataFrame:
    """Merge :func:`set_sketches` by group, e.g. to add a new batch or roll months up into years."""
    merged = F.theta_union_agg("sketch", _LOG_THETA_ENTRIES)
    return sketches.groupBy(col(group_col)).agg(
        total("n").alias("n"), merged.alias("sketch")
    )


def set_overlaps(sketches: DataFrame, group_col: str) -> DataFrame:
    """Estimate the overlap between each pair of groups in materialized :func:`set_sketches`.

    ``<group_col>_a`` is the group that sorts first. Estimates cover the intersection (``both``),
    A minus B (``lost``), B minus A (``gained``) and the union (``either``). Pairs are generated
    from the group keys alone.
    """
    a, b = f"{group_col}_a", f"{group_col}_b"
    following = Window.orderBy(col(group_col)).rowsBetween(1, Window.unboundedFollowing)
    groups = sketches.select(
        col(group_col).alias(a),
        F.collect_list(col(group_col)).over(following).alias("later"),
    )
    pairs = groups.select(col(a), F.explode("later").alias(b))
    pairs = pairs.repartition(sketches.sparkSession.sparkContext.defaultParallelism)
    for name, side in [(a, "a"), (b, "b")]:
        side_sketches = sketches.select(col(group_col), "n", "sketch").toDF(
            name, f"rows_{side}", f"sketch_{side}"
        )
        pairs = lookup(pairs, side_sketches, [name], "inner")
    set_ops = {
        "both": F.theta_intersection("sketch_a", "sketch_b"),
        "lost": F.theta_difference("sketch_a", "sketch_b"),
        "gained": F.theta_difference("sketch_b", "sketch_a"),
        "either": F.theta_union("sketch_a", "sketch_b", _LOG_THETA_ENTRIES + 1),
    }
    estimates = [
        F.theta_sketch_estimate(op).alias(f"approx_{n}") for n, op in set_ops.items()
    ]
    return pairs.select(col(a), col(b), "rows_a", "rows_b", *estimates)
