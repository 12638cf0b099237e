"""Count, list and compare data quality rule violations.

Rules can overlap: a whitespace-only name is blank, padded and a placeholder. Violation counts
should not be summed across rules.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col, cols, concat_flag_names, total
from tableprep.operators.ordering import top_n
from tableprep.spec import Rule


def find_violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that violate a rule."""
    return df.filter(rule.broken())


def sample_violations(df: DataFrame, rule: Rule, n: int = 10) -> DataFrame:
    """Return the first ``n`` violations, sorted by the rule's ``shown`` columns for determinism."""
    display_cols = cols(rule.shown or df.columns)
    order_by = [column.asc_nulls_last() for column in display_cols]
    return top_n(find_violations(df, rule).select(*display_cols), order_by, n)


def violation_reasons(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates; empty if it passes."""
    return concat_flag_names({rule.name: rule.broken() for rule in rules})


def count_violations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count violations of all rules in a single scan.

    The result has the ``by`` columns, ``rule``, ``rows`` and ``violations``. Every rule has a row
    in every group, even with no violations.
    """
    per_rule = [
        F.struct(F.lit(rule.name), F.count("*"), F.count_if(rule.broken()))
        for rule in rules
    ]
    rule_counts = F.array(*per_rule).cast(
        "array<struct<rule:string, rows:bigint, violations:bigint>>"
    )
    return (
        df.groupBy(*cols(by))
        .agg(rule_counts.alias("_rules"))
        .select(*cols(by), F.inline("_rules"))
    )


def compare_violations(
    prev_counts: DataFrame,
    new_counts: DataFrame,
    tolerance: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Compare two results of :func:`count_violations` to detect data quality regressions.

    A rule has ``passed`` unless its violation rate increased by more than ``tolerance``.
    Rates are compared as exact fractions, and an empty table's rate is 0.
    """
    combined = prev_counts.withColumn("side", F.lit("prev")).unionByName(
        new_counts.withColumn("side", F.lit("new"))
    )
    counts = combined.groupBy("rule").agg(
        *[
            total(F.when(F.col("side") == side, col(metric))).alias(f"{side}_{metric}")
            for side in ("prev", "new")
            for metric in ("rows", "violations")
        ]
    )
    prev_rows = F.greatest("prev_rows", F.lit(1)).cast("decimal(38,0)")
    new_rows = F.greatest("new_rows", F.lit(1)).cast("decimal(38,0)")
    scaled_increase = (
        F.col("new_violations") * prev_rows - F.col("prev_violations") * new_rows
    )
    passed = (
        scaled_increase * tolerance.denominator
        <= prev_rows * new_rows * tolerance.numerator
    )
    return counts.withColumn("passed", passed)
