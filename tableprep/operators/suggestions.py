"""Suggest data quality checks from a trusted table and evaluate them on another."""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tableprep.functions import predicates, text
from tableprep.functions.columns import col, total
from tableprep.functions.predicates import Predicate
from tableprep.operators.checks import compare_violations, count_violations
from tableprep.operators.profiling import group_sizes
from tableprep.operators.sketches import distinct_sketch
from tableprep.sources.local import create_local_df
from tableprep.spec import Rule


@dataclass(frozen=True)
class Suggestion:
    """A suggested check for a column. Without a ``test``, it is a uniqueness check."""

    column: str
    check: str
    expectation: str
    test: Predicate | None = None

    @property
    def name(self) -> str:
        return f"{self.check}:{self.column}"

    def as_rule(self) -> Rule:
        return Rule(self.name, self.column, self.test)


def suggest_checks(trusted_df: DataFrame, noise_rate: float = 0.02) -> list[Suggestion]:
    """Suggest not-null, allowed-value, range, text quality and uniqueness checks in one scan.

    Even a trusted dump contains some bad data, so a check is suggested when at most ``noise_rate``
    of the rows violate it, and ranges use percentiles instead of min and max. Upper bounds include
    headroom because ids and dates increase from one dump to the next.
    """
    if not 0.0002 <= noise_rate < 1:
        raise ValueError("noise must be from 0.0002 to under 1")
    aliased_df = trusted_df.select(
        *[col(name).alias(f"column_{i}") for i, name in enumerate(trusted_df.columns)]
    )
    row_count, *column_stats = aliased_df.agg(
        F.count("*"), *[_column_stats(field, noise_rate) for field in aliased_df.schema]
    ).first()
    return [
        suggestion
        for field, stats in zip(trusted_df.schema, column_stats)
        for suggestion in _suggest_column_checks(field, stats, row_count, noise_rate)
    ]


def evaluate_checks(
    suggestions: list[Suggestion],
    trusted_df: DataFrame,
    new_df: DataFrame,
    tolerance: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Count each suggestion's violations in both tables.

    A check ``holds`` unless its violation rate increased beyond ``tolerance``. For a uniqueness
    check, every row after the first for each non-null value is a violation.
    """
    checks_df = create_local_df(
        trusted_df.sparkSession,
        [(s.name, s.column, s.check, s.expectation) for s in suggestions],
        "rule string, column_name string, `check` string, expectation string",
    )
    before = _count_suggestion_violations(suggestions, trusted_df)
    after = _count_suggestion_violations(suggestions, new_df)
    results = compare_violations(before, after, tolerance)
    return checks_df.join(results, "rule").select(
        "column_name",
        "check",
        "expectation",
        F.col("prev_violations").alias("trusted_violations"),
        (F.col("prev_violations") / F.greatest("prev_rows", F.lit(1))).alias(
            "trusted_share"
        ),
        "new_violations",
        (F.col("new_violations") / F.greatest("new_rows", F.lit(1))).alias("new_share"),
        F.col("passed").alias("holds"),
    )


def _column_stats(field: StructField, noise_rate: float) -> Column:
    value = F.col(field.name)
    data_type = field.dataType
    metrics = {
        "present": F.count(value),
        "distinct": F.hll_sketch_estimate(distinct_sketch(value)),
    }
    if isinstance(data_type, IntegralType | StringType):
        # A frequent value covers at least noise_rate / 4 of the values, which bounds their number.
        max_items = ceil(4 / noise_rate)
        metrics["commonest"] = F.expr(
            f"approx_top_k({field.name}, {max_items}, {50 * max_items})"
        )
    if isinstance(data_type, StringType):
        metrics["padded"] = F.count_if(text.is_padded(value))
        metrics["placeholders"] = F.count_if(text.is_placeholder(value))
        range_value = F.length(value)
    elif isinstance(data_type, TimestampNTZType | TimestampType | DateType):
        range_value = F.year(value)
    elif isinstance(data_type, NumericType):
        range_value = F.nanvl(value.cast("double"), F.lit(None))
    else:
        range_value = F.lit(None).cast("double")
    metrics["bounds"] = F.percentile_approx(
        range_value, [noise_rate / 4, 1 - noise_rate / 4]
    )
    return F.struct(*[metric.alias(name) for name, metric in metrics.items()])


def _suggest_column_checks(
    field: StructField, stats: Row, row_count: int, noise_rate: float
) -> list[Suggestion]:
    if not stats.present:
        return []
    name = field.name
    data_type = field.dataType
    min_covered = (1 - noise_rate) * stats.present
    suggestions = []
    if stats.present >= (1 - noise_rate) * row_count:
        suggestions.append(
            Suggestion(name, "required", "is not null", predicates.is_missing)
        )

    frequent_values = {
        item: count
        for item, count in stats.asDict().get("commonest", ())
        if item is not None and count >= max(noise_rate / 4 * stats.present, 2)
    }
    if sum(frequent_values.values()) >= min_covered:
        allowed = sorted(frequent_values)
        expectation = f"is one of {', '.join(map(repr, allowed))}"
        is_disallowed = predicates.not_in(*allowed)
        return [
            *suggestions,
            Suggestion(name, "allowed_values", expectation, is_disallowed),
        ]

    if "commonest" in stats and stats.distinct >= (1 - 2 * noise_rate) * stats.present:
        suggestions.append(Suggestion(name, "key", "does not repeat"))
    if isinstance(data_type, StringType):
        if stats.padded <= noise_rate * stats.present:
            suggestions.append(
                Suggestion(name, "unpadded", "has no outer spaces", text.is_padded)
            )
        if stats.placeholders <= noise_rate * stats.present:
            suggestions.append(
                Suggestion(name, "meaningful", "is no placeholder", text.is_placeholder)
            )
    if stats.bounds:
        suggestions.append(_range(field, *stats.bounds))
    return suggestions


def _range(field: StructField, low: float, high: float) -> Suggestion:
    if isinstance(field.dataType, StringType):
        max_length = 2 * high
        expectation = f"has at most {max_length} characters"
        return Suggestion(
            field.name, "length", expectation, lambda v: F.length(v) > max_length
        )
    if isinstance(field.dataType, NumericType):
        min_value = 0 if low >= 0 else 2 * low - high
        max_value = 2 * high - low
        expectation = f"is from {min_value:.15g} to {max_value:.15g}"
        return Suggestion(
            field.name, "range", expectation, lambda v: ~v.between(min_value, max_value)
        )
    max_year = high + max((high - low) // 2, 1)
    expectation = f"is in the years {low} to {max_year}"
    return Suggestion(
        field.name, "range", expectation, lambda v: ~F.year(v).between(low, max_year)
    )


def _count_suggestion_violations(
    suggestions: list[Suggestion], df: DataFrame
) -> DataFrame:
    rules = [suggestion.as_rule() for suggestion in suggestions if suggestion.test]
    counts = [count_violations(df, rules)]
    for key_check in (suggestion for suggestion in suggestions if not suggestion.test):
        sizes = group_sizes(df.select(col(key_check.column).alias("key")), "key")
        duplicate_count = F.when(F.col("key").isNotNull(), F.col("n") - 1)
        counts.append(
            sizes.agg(
                F.lit(key_check.name).alias("rule"),
                total("n").alias("rows"),
                total(duplicate_count).alias("violations"),
            )
        )
    return reduce(DataFrame.unionByName, counts)
