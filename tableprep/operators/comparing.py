"""Operators for comparing two tables.

Both sides are unioned and aggregated rather than joined. This makes comparisons null-safe and
robust to duplicate or skewed keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import (
    explode_rows,
    col,
    cols,
    concat_flag_names,
    row_hash,
    total,
)
from tableprep.operators.joins import lookup
from tableprep.operators.profiling import row_count
from tableprep.sources.local import create_local_df
from tableprep.sources.scratch import materialize

_IS_NEW = "_is_new"


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a single row with ``rows_in``, ``rows_out`` and ``rows_removed``."""
    counts = _union_with_side_flag(before.select(), after.select()).agg(
        *_side_counts("rows_in", "rows_out")
    )
    return counts.withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))


def compare_counts(
    expected: DataFrame,
    actual: DataFrame,
    group_cols: Sequence[str],
    weight: str | None = None,
    actual_weight: str | None = None,
) -> DataFrame:
    """Return ``expected_rows``, ``actual_rows`` and ``matches`` for each group in either table.

    If ``expected`` is pre-aggregated, ``weight`` names its count column;
    ``actual_weight`` does the same for ``actual``.
    """
    expected_count, actual_count = (
        col(name) if name else F.lit(1) for name in (weight, actual_weight)
    )
    rows = expected.select(*cols(group_cols), expected_count, F.lit(0))
    rows = rows.union(actual.select(*cols(group_cols), F.lit(0), actual_count))
    count_cols = ("expected_rows", "actual_rows")
    counts = (
        rows.toDF(*group_cols, *count_cols)
        .groupBy(*cols(group_cols))
        .agg(*[total(c).alias(c) for c in count_cols])
    )
    return counts.withColumn("matches", F.col("expected_rows") == F.col("actual_rows"))


def compute_fingerprints(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count (``rows``) and an order-independent ``fingerprint`` per group.

    The fingerprint is two sums of independently seeded 64-bit row hashes. It distinguishes
    multisets of rows without shuffling the rows themselves.
    """
    hash_sums = [
        F.sum(row_hash(cols(df.columns), seed).cast("decimal(20,0)")) for seed in (1, 2)
    ]
    return df.groupBy(*cols(group_cols)).agg(
        F.count("*").alias("rows"), F.concat_ws(":", *hash_sums).alias("fingerprint")
    )


def compare_fingerprints(
    before: DataFrame, after: DataFrame, *group_cols: str
) -> DataFrame:
    """Classify each group from :func:`compute_fingerprints` as added, removed, kept or replaced."""
    is_new, rows = F.col(_IS_NEW), F.col("rows")
    content_matches = F.min("fingerprint") == F.max("fingerprint")
    return _classify_changes(
        _union_with_side_flag(before, after),
        group_cols,
        F.when(~is_new, rows),
        F.when(is_new, rows),
        content_matches,
    )


def roll_up_actions(comparison: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up :func:`compare_fingerprints` results; a group is kept if all its subgroups are."""
    all_kept = F.bool_and(F.col("action") == "kept")
    return _classify_changes(
        comparison, group_cols, F.col("rows_before"), F.col("rows_after"), all_kept
    )


def _classify_changes(
    df: DataFrame,
    group_cols: Sequence[str],
    count_before: Column,
    count_after: Column,
    content_matches: Column,
) -> DataFrame:
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    groups = df.groupBy(*cols(group_cols)).agg(
        total(count_before).alias("rows_before"),
        total(count_after).alias("rows_after"),
        content_matches.alias("alike"),
    )
    action = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .when(F.col("alike") & (rows_before == rows_after), "kept")
        .otherwise("replaced")
    )
    return groups.select(
        *cols(group_cols), action.alias("action"), rows_before, rows_after
    )


def diff(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys whose rows differ, as ``added``, ``removed`` or ``changed``.

    A key is unchanged if both tables have the same multiset of rows for it. For a changed
    key, ``changed_columns`` lists the columns whose set of values differs. Only the rows of
    keys that differ are unpivoted.
    """
    value_cols = [name for name in new_df.columns if name != key]
    rows = _union_with_side_flag(old_df, new_df).filter(col(key).isNotNull())
    count_exprs = _side_counts("prev_rows", "new_rows")
    row_counts = rows.groupBy(*cols(new_df.columns)).agg(*count_exprs)
    mismatches = row_counts.filter(F.col("prev_rows") != F.col("new_rows"))
    changed_rows = lookup(
        rows, materialize(mismatches.select(col(key)).distinct()), [key], "left_semi"
    )

    # Unpivot into a struct with one field per column to preserve data types.
    typed_nulls = {
        name: F.lit(None).cast(new_df.schema[name].dataType) for name in value_cols
    }
    unpivoted = changed_rows.select(
        col(key).alias("key"),
        _IS_NEW,
        explode_rows(
            {
                "column": name,
                "value": F.struct(*_alias_columns({**typed_nulls, name: col(name)})),
            }
            for name in value_cols
        ),
    )
    value_counts = unpivoted.groupBy("key", "column", "value").agg(*count_exprs)
    prev_rows = F.col("prev_rows")
    new_rows = F.col("new_rows")
    is_one_sided = (prev_rows == 0) | (new_rows == 0)
    change_flags = {
        name: F.bool_or(is_one_sided & (F.col("column") == name)) for name in value_cols
    }
    is_first_column = F.col("column") == value_cols[0]
    per_key = value_counts.groupBy("key").agg(
        total(F.when(is_first_column, prev_rows)).alias("prev_rows"),
        total(F.when(is_first_column, new_rows)).alias("new_rows"),
        concat_flag_names(change_flags).alias("changed_columns"),
    )
    change_type = F.when(prev_rows == 0, "added").when(new_rows == 0, "removed")
    return per_key.select(
        "key",
        change_type.otherwise("changed").alias("change_type"),
        prev_rows,
        new_rows,
        F.when(~is_one_sided, F.col("changed_columns")).alias("changed_columns"),
    )


def measure_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Measure the distribution drift of each named expression.

    ``distance`` is the total variation distance: 0 for equal distributions, 1 for disjoint ones.
    """
    unpivoted = _union_with_side_flag(old_df, new_df).select(
        _IS_NEW,
        explode_rows(
            {"column_name": name, "value": value.cast("string")}
            for name, value in columns.items()
        ),
    )
    count_before = F.col("before")
    count_after = F.col("after")
    prev_freq = count_before / F.greatest(row_count(old_df).scalar(), F.lit(1))
    new_freq = count_after / F.greatest(row_count(new_df).scalar(), F.lit(1))
    value_shifts = (
        unpivoted.groupBy("column_name", "value")
        .agg(*_side_counts("before", "after"))
        .select(
            "column_name",
            count_before,
            count_after,
            F.abs(prev_freq - new_freq).alias("shift"),
        )
    )
    column_names_df = create_local_df(
        new_df.sparkSession, zip(columns), "column_name string"
    )
    return (
        value_shifts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count_if(count_before > 0).alias("prev_values"),
            F.count_if(count_after > 0).alias("new_values"),
            F.count_if(count_before == 0).alias("appeared"),
            F.count_if(count_after == 0).alias("vanished"),
            (total("shift") / 2).alias("distance"),
        )
    )


def _union_with_side_flag(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn(_IS_NEW, F.lit(False)).unionByName(
        new_df.withColumn(_IS_NEW, F.lit(True))
    )


def _side_counts(old_alias: str, new_alias: str) -> list[Column]:
    return [
        F.count_if(~F.col(_IS_NEW)).alias(old_alias),
        F.count_if(F.col(_IS_NEW)).alias(new_alias),
    ]


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
