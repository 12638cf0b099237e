"""Column profiling: counts, distributions and value ranges.

Null is treated as a value throughout: it forms a group and counts as one distinct value. If a
result includes an input column already named ``n`` or ``place``, the added column gets a
trailing underscore.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions import text
from tableprep.functions.columns import (
    explode_rows,
    col,
    cols,
    concat_flag_names,
    total,
    make_unique_name,
)
from tableprep.operators.ordering import top_n


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("row_count"))


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return up to ``n`` rows for inspection.

    With ``order_by``, return the first rows in that order, nulls last, ranked in ``place``.
    This requires a full scan. Otherwise, return whichever rows are read first.
    """
    if order_by is None:
        return df.limit(n)
    sort_order = [column.asc_nulls_last() for column in cols(order_by)]
    return top_n(df, sort_order, n, make_unique_name("place", df.columns))


def null_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*[F.count_if(col(name).isNull()).alias(name) for name in df.columns])


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a share as a percentage, rounded half up to 4 decimals. 0 out of 0 gives 0.

    Integer arithmetic avoids floating-point rounding errors on values that end in exactly 5.
    """
    scaled = numerator.cast("decimal(20,0)") * 2_000_000 + denominator
    return (
        F.call_function("div", scaled, 2 * F.greatest(denominator, F.lit(1))) / 10_000
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute ``null_count`` and ``null_pct`` per ``column_name`` in a single scan."""
    counts = df.agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(column.isNull()) for column in cols(df.columns)]).alias(
            "nulls"
        ),
    )
    column_stats = (
        {"column_name": name, "null_count": F.col("nulls")[position]}
        for position, name in enumerate(df.columns)
    )
    null_pct = percentage(F.col("null_count"), F.col("rows")).alias("null_pct")
    return counts.select("rows", explode_rows(column_stats)).select(
        "column_name", "null_count", null_pct
    )


def null_patterns(df: DataFrame) -> DataFrame:
    """Return each ``pattern`` of columns that are null together, with its count ``n`` and ``pct``."""
    flags = {name: f"null_{position}" for position, name in enumerate(df.columns)}
    counts = df.groupBy(
        *[col(name).isNull().alias(flag) for name, flag in flags.items()]
    ).count()
    return counts.select(
        concat_flag_names({name: F.col(flag) for name, flag in flags.items()}).alias(
            "pattern"
        ),
        F.col("count").alias("n"),
        (100.0 * F.col("count") / row_count(df).scalar()).alias("pct"),
    )


def group_sizes(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` per combination of values, in no particular order."""
    return df.groupBy(*cols(columns)).agg(
        F.count("*").alias(make_unique_name("n", columns))
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` per group, sorted by ``columns`` ascending, nulls first."""
    return group_sizes(df, *columns).orderBy(*cols(columns))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column)).distinct()


def cardinality(df: DataFrame, column: str) -> DataFrame:
    """Return the exact number of distinct values."""
    return distinct_values(df, column).agg(F.count("*").alias("distinct_values"))


def value_ranges(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return a single row with ``min_<label>`` and ``max_<label>`` for each labelled column."""
    return df.agg(
        *[
            agg_func(col(column)).alias(f"{prefix}_{label}")
            for label, column in columns.items()
            for prefix, agg_func in (("min", F.min), ("max", F.max))
        ]
    )


def largest_groups(group_counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` groups of :func:`group_sizes`; ties sort by ascending value, nulls first."""
    *group_columns, n = cols(group_counts.columns)
    return top_n(
        group_counts,
        [n.desc(), *group_columns],
        k,
        make_unique_name("place", group_counts.columns),
    )


def top_values(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent values, with their rank ``place`` and count ``n``."""
    return largest_groups(group_sizes(df, column), k)


def value_shapes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the formats in string columns, with their count ``n`` and minimum value as ``example``."""
    unpivoted_df = df.select(
        explode_rows({"column_name": name, "value": col(name)} for name in columns)
    )
    return unpivoted_df.groupBy(
        "column_name", text.shape(F.col("value")).alias("shape")
    ).agg(F.count("*").alias("n"), F.min("value").alias("example"))


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return normalized values that have multiple raw spellings, with the most frequent spelling."""
    spelling = F.col("spelling")
    spelling_counts = group_sizes(
        df.select(col(column).alias("spelling")).dropna(), "spelling"
    )
    variant_stats = spelling_counts.groupBy(
        text.normalized(spelling).alias("value")
    ).agg(
        F.count("*").alias("spellings"),
        F.sum("n").alias("n"),
        F.min_by(spelling, F.struct(-F.col("n"), spelling)).alias("top_spelling"),
        F.max("n").alias("top_n"),
    )
    return variant_stats.filter(F.col("spellings") > 1)


def hidden_characters(df: DataFrame, column: str) -> DataFrame:
    """Find invisible characters that remain after trimming and make identical-looking values differ.

    For each ``code_point``, report the distinct ``spellings`` and ``n`` rows containing it, the
    rows where it starts or ends the trimmed value, and the most frequent spelling as ``example``.
    """
    spelling = F.col("spelling")
    character = F.col("character")
    n = F.col("n")
    spelling_counts = group_sizes(df.select(col(column).alias("spelling")), "spelling")
    invisible_chars = spelling_counts.withColumn(
        "character", F.explode(text.hidden_characters(spelling))
    )
    is_leading_or_trailing = F.trim(spelling).startswith(character) | F.trim(
        spelling
    ).endswith(character)
    return invisible_chars.groupBy(
        F.format_string("U+%04X", F.ascii(character)).alias("code_point")
    ).agg(
        F.count("*").alias("spellings"),
        F.sum(n).alias("n"),
        total(F.when(is_leading_or_trailing, n)).alias("outer_rows"),
        F.min_by(spelling, F.struct(-n, spelling)).alias("example"),
    )
