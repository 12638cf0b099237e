"""Exploratory profiling and schema inference for unfamiliar tables and dumps."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from tableprep.functions import text
from tableprep.functions.columns import explode_rows, col, total
from tableprep.functions.convert import (
    convert,
    parse_integer,
    parse_timestamp,
    get_type_name,
)
from tableprep.sources.local import create_local_df

_KEY_TYPES = {
    "whole": "bigint",
    "real": "double",
    "time": "timestamp_ntz",
    "other": "string",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact cardinality and range in one scan.

    The table is unpivoted, so the shuffle grows with the number of distinct values rather than
    quadratically with the number of columns, as it does with multiple ``count_distinct`` calls.
    NaN is a single value greater than all numbers, and -0.0 equals 0.0. Numeric columns populate
    ``min_number`` and ``max_number``; timestamp columns populate ``min_time`` and ``max_time``.
    """
    unpivoted = df.select(
        explode_rows(
            {"position": position, **_cell_key(field)}
            for position, field in enumerate(df.schema)
        )
    )
    value_counts = unpivoted.groupBy("position", *_KEY_TYPES).agg(
        F.count("*").alias("n")
    )
    value_counts = _with_placeholder_rows(value_counts, len(df.columns))
    is_null = reduce(and_, map(F.isnull, _KEY_TYPES))
    numeric_value = F.coalesce(F.col("real"), F.col("whole").cast("double"))
    return (
        value_counts.groupBy("position")
        .agg(
            total("n").alias("total_rows"),
            total(F.when(is_null, F.col("n"))).alias("null_count"),
            F.count("n").alias("distinct_values"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
        .select(_column_name_at_position(df.columns), "*")
        .drop("position")
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Report text quality checks and raw and normalised cardinality for each string column.

    Checks on the full text run map-side; only flags and digests are shuffled.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        return profile_text(df.select(F.lit("").alias("none")).limit(0)).limit(0)
    unpivoted = df.select(
        explode_rows(
            {"position": position, "value": col(name)}
            for position, name in enumerate(string_cols)
        )
    )
    value, cleaned = F.col("value"), F.col("cleaned")
    flags = {
        "null_count": value.isNull(),
        "empty_count": cleaned == "",
        "padded_count": text.is_padded(value),
        "placeholder_count": cleaned.isin(*text.PLACEHOLDERS),
    }
    raw_counts = (
        unpivoted.withColumn("cleaned", text.normalized(value))
        .groupBy(
            "position",
            text.text_dedup_key(cleaned).alias("merged"),
            text.text_dedup_key(value),
        )
        .agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    )
    flag_totals = [total(name).alias(name) for name in flags]
    normalized_counts = raw_counts.groupBy("position", "merged").agg(
        *flag_totals, F.count("*").alias("spellings")
    )
    return (
        _with_placeholder_rows(normalized_counts, len(string_cols))
        .groupBy("position")
        .agg(
            *flag_totals,
            total("spellings").alias("distinct_raw"),
            F.count("spellings").alias("distinct_clean"),
        )
        .select(_column_name_at_position(string_cols), "*")
        .drop("position")
    )


def find_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure approximate functional dependencies between all pairs of ``columns`` in one scan.

    Of the ``n`` rows where both values are non-null, ``exceptions`` is the minimum number to remove
    so each ``determinant`` value maps to one ``dependent`` value. ``blind_exceptions`` is the
    baseline with no determinant; a dependency is only worth enforcing if it is well below that.
    """
    value_keys = {
        name: text.text_dedup_key(col(name).cast("string")) for name in columns
    }
    value_pairs = df.select(
        explode_rows(
            {
                "one": left,
                "other": right,
                "one_value": value_keys[left],
                "other_value": value_keys[right],
            }
            for left, right in combinations(columns, 2)
        )
    )
    pair_counts = (
        value_pairs.dropna().groupBy(*value_pairs.columns).agg(F.count("*").alias("n"))
    )

    def build_dependency_row(
        determinant: str, dependent: str, **metrics: Column | None
    ) -> dict:
        return {
            "determinant": F.col(determinant),
            "dependent": F.col(dependent),
            **metrics,
        }

    directed_pairs = explode_rows(
        build_dependency_row(left, right, value=F.col(f"{left}_value"), n=F.col("n"))
        for left, right in (("one", "other"), ("other", "one"))
    )
    per_value = pair_counts.select(directed_pairs).groupBy(
        "determinant", "dependent", "value"
    )
    value_counts = per_value.agg(F.sum("n").alias("n"), F.max("n").alias("usual"))
    # Each value's count also feeds the reverse dependency, whose baseline predicts the mode.
    n, mode_count = F.col("n"), F.col("usual")
    contributions = [
        build_dependency_row(
            "determinant", "dependent", n=n, usual=mode_count, guessed=None
        ),
        build_dependency_row("dependent", "determinant", n=None, usual=None, guessed=n),
    ]
    return (
        value_counts.select(explode_rows(contributions))
        .groupBy("determinant", "dependent")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n - mode_count).alias("exceptions"),
            (F.sum(n) - F.max("guessed")).alias("blind_exceptions"),
        )
    )


def infer_attributes(records: DataFrame) -> DataFrame:
    """List the attributes found in XML records and infer the data type of each.

    ``records`` has the columns ``file`` and ``attributes``. Every value is checked, so a single
    unparseable value makes its attribute fall back to string.
    """
    value = F.col("value")
    attribute_values = records.select(
        "file", F.explode("attributes").alias("attribute", "value")
    )
    type_checks = {
        "integers": ("bigint", parse_integer(value).isNotNull()),
        "booleans": ("boolean", text.normalized(value).isin("true", "false")),
        "times": ("timestamp", parse_timestamp(value).isNotNull()),
    }
    counts = attribute_values.groupBy("attribute").agg(
        F.count_distinct("file").alias("files"),
        F.count("*").alias("n"),
        *[F.count_if(check).alias(name) for name, (_, check) in type_checks.items()],
    )
    candidate_types = [
        F.when(F.col(name) == F.col("n"), dtype)
        for name, (dtype, _) in type_checks.items()
    ]
    return counts.withColumn(
        "inferred_type", F.coalesce(*candidate_types, F.lit("string"))
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame for reporting."""
    rows = [
        (position, f.name, get_type_name(f.dataType))
        for position, f in enumerate(df.schema, start=1)
    ]
    return create_local_df(
        df.sparkSession, rows, "place int, column_name string, type string"
    )


def _cell_key(field: StructField) -> dict[str, Column]:
    """Map a column of any type to a fixed set of typed grouping keys without losing precision."""
    value, data_type = col(field.name), field.dataType
    if isinstance(data_type, IntegralType):
        key_values = {"whole": value}
    elif isinstance(data_type, DecimalType):
        key_values = {"real": value, "other": value}
    elif isinstance(data_type, FractionalType):
        key_values = {"real": value}
    elif get_type_name(data_type) == "timestamp":
        key_values = {"time": convert(value, data_type, "timestamp")}
    elif isinstance(data_type, BinaryType):
        key_values = {"other": F.sha2(value, 256)}
    else:
        key_values = {"other": text.text_dedup_key(value.cast("string"))}
    return {
        key: F.lit(key_values.get(key)).cast(dtype) for key, dtype in _KEY_TYPES.items()
    }


def _with_placeholder_rows(df: DataFrame, num_columns: int) -> DataFrame:
    """Add a null placeholder row per column so that an empty table still reports every column."""
    positions = df.sparkSession.range(0, num_columns, 1, 1).select(
        F.col("id").cast("int")
    )
    return df.unionByName(positions.toDF("position"), allowMissingColumns=True)


def _column_name_at_position(names: list[str]) -> Column:
    return F.get(F.lit(names), F.col("position")).alias("column_name")
