"""Queries that profile the size, contents and data quality of a raw dump."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.badges import BADGES, spec
from tableprep.operators import (
    checks,
    cleaning,
    discovery,
    keys,
    profiling,
    suggestions,
)
from tableprep.operators.references import (
    find_inclusion_dependencies,
    infer_foreign_keys,
)
from tableprep.plans import profile
from tableprep.plans.json_load import JsonStore
from tableprep.queries.inputs import awards, earlier_badges, raw_badges
from tableprep.sources.scratch import new_scratch_path
from tableprep.sources.tables import read_table, ensure_parallelism
from tableprep.spec import Rule

RELATED_TABLES = "badges badges_prev badge_feed customer orders lineitem part supplier nation region".split()


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight summary data quality metrics for the dump."""
    return profile.summarize(raw_badges(spark, data_dir), BADGES)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiler and return its counts: rows, nulls, distributions and checks."""
    return profile.profile(raw_badges(spark, data_dir), BADGES)["counts"]


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the dump."""
    return profiling.row_count(raw_badges(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw rows in a deterministic order."""
    return profiling.preview(raw_badges(spark, data_dir), order_by=BADGES.raw_columns)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of each column."""
    return profiling.null_counts(raw_badges(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of nulls per column."""
    return profiling.null_profile(raw_badges(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of columns that are null in the same row."""
    return profiling.null_patterns(raw_badges(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw class, including invalid and null values."""
    return profiling.value_counts(raw_badges(spark, data_dir), spec.CLASS.raw)


def tag_based_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value of the tag flag."""
    return profiling.value_counts(raw_badges(spark, data_dir), spec.TAG_BASED.raw)


def tag_based_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the tag flag, to help detect unexpected ones."""
    return profiling.distinct_values(raw_badges(spark, data_dir), spec.TAG_BASED.raw)


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per year."""
    return profiling.value_counts(awards(spark, data_dir), BADGES.year)


def name_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct raw names, counting null as a value."""
    return profiling.cardinality(raw_badges(spark, data_dir), spec.NAME.raw)


def top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw names."""
    top_values = profiling.top_values(raw_badges(spark, data_dir), spec.NAME.raw)
    return top_values.toDF("place", "name", "n")


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized names that have multiple raw spellings."""
    variants = profiling.spelling_variants(raw_badges(spark, data_dir), spec.NAME.raw)
    return variants.withColumnRenamed("value", "name")


def hidden_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invisible characters in names, which remain after cleaning and create name variants."""
    return profiling.hidden_characters(raw_badges(spark, data_dir), spec.NAME.raw)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum date and user id."""
    columns = {field.name: field.raw for field in BADGES.ranges}
    return profiling.value_ranges(raw_badges(spark, data_dir), columns)


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value formats in the all-string dump, for review before casting."""
    columns = [field.raw for field in BADGES.fields if field.type != "string"]
    return profiling.value_shapes(read_table(spark, data_dir, "badges_text"), columns)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, including null."""
    return keys.find_duplicate_keys(raw_badges(spark, data_dir), spec.ID.raw).toDF(
        "id", "n"
    )


def duplicate_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that occur more than once."""
    return keys.count_duplicate_keys(raw_badges(spark, data_dir), spec.ID.raw)


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids and the columns in which their rows have conflicting values."""
    conflicts = keys.find_key_conflicts(raw_badges(spark, data_dir), spec.ID.raw)
    return conflicts.withColumnRenamed("key", "id")


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of ids missing from the dump."""
    return keys.find_key_gaps(raw_badges(spark, data_dir), spec.ID.raw)


def misdated_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find awards dated far from both adjacent ids, indicating a late record or an outlier date."""
    misdated = keys.find_out_of_order_keys(
        raw_badges(spark, data_dir), spec.ID.raw, spec.DATE.raw
    )
    return misdated.toDF("id", "date", "n", "previous_date", "next_date", "kind")


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies among user, name, class and tag flag, to suggest rules."""
    columns = [
        field.raw for field in (spec.USER, spec.NAME, spec.CLASS, spec.TAG_BASED)
    ]
    return discovery.find_functional_dependencies(
        ensure_parallelism(raw_badges(spark, data_dir)), columns
    )


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each combination of id, user, name and date as a candidate key."""
    columns = [field.raw for field in (spec.ID, spec.USER, spec.NAME, spec.DATE)]
    return keys.candidate_keys(ensure_parallelism(raw_badges(spark, data_dir)), columns)


def required_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required date, user and name columns."""
    return _count_rule_violations(
        spark, data_dir, spec.NULL_DATE, spec.NULL_USER, spec.NULL_NAME
    )


def blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names that are empty after trimming."""
    return _count_rule_violations(spark, data_dir, spec.EMPTY_NAME)


def padded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names with leading or trailing spaces."""
    return _count_rule_violations(spark, data_dir, spec.PADDED_NAME)


def placeholder_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names that are placeholders for a missing value."""
    return _count_rule_violations(spark, data_dir, spec.PLACEHOLDER_NAME)


def placeholder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose name is a placeholder for a missing value."""
    return checks.find_violations(raw_badges(spark, data_dir), spec.PLACEHOLDER_NAME)


def invalid_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-null class other than gold, silver or bronze."""
    return checks.find_violations(raw_badges(spark, data_dir), spec.INVALID_CLASS)


def negative_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a negative user id."""
    return checks.find_violations(raw_badges(spark, data_dir), spec.NEGATIVE_USER)


def violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample ten rows with an invalid class and ten with a negative user id."""
    raw = raw_badges(spark, data_dir)
    class_rows, user_rows = (
        checks.sample_violations(raw, rule).withColumn("rule", F.lit(rule.name))
        for rule in (spec.INVALID_CLASS, spec.NEGATIVE_USER)
    )
    columns = [field.raw for field in (spec.ID, spec.USER, spec.NAME, spec.CLASS)]
    samples = class_rows.unionByName(user_rows, allowMissingColumns=True).select(
        "rule", "place", *columns
    )
    return samples.toDF("rule", "place", "id", "user_id", "name", "raw_class")


def quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule and year, to show when each data quality issue appeared."""
    raw_with_year = cleaning.with_year(
        raw_badges(spark, data_dir), spec.DATE.raw, BADGES.year
    )
    counts = checks.count_violations(raw_with_year, BADGES.rules, by=[BADGES.year])
    violation_pct = 100.0 * F.col("violations") / F.col("rows")
    return counts.withColumn("pct", violation_pct).withColumnRenamed(
        "rows", "year_rows"
    )


def type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected types, actual types and cast failures for the typed and all-string dumps."""
    audit = partial(cleaning.type_audit, fields=BADGES.fields)
    return _profile_tables(spark, data_dir, ["badges", "badges_text"], audit)


def profile_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and range for every column of two tables that have no spec."""
    return _profile_tables(
        spark,
        data_dir,
        ["lineitem", "events"],
        lambda df: discovery.profile_columns(ensure_parallelism(df)),
    )


def text_rules_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the name checks on two tables' string columns and report normalization collisions."""
    return _profile_tables(
        spark, data_dir, ["badges_text", "documents"], discovery.profile_text
    )


def suggest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer checks from the previous dump and evaluate them against the current one."""
    baseline = earlier_badges(spark, data_dir)
    suggested_checks = suggestions.suggest_checks(baseline)
    return suggestions.evaluate_checks(
        suggested_checks, baseline, raw_badges(spark, data_dir)
    )


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate inclusion dependencies across ten tables and report orphans for each."""
    return find_inclusion_dependencies(
        {name: read_table(spark, data_dir, name) for name in RELATED_TABLES}
    )


def suggest_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inclusion dependencies that are likely foreign keys, with supporting evidence."""
    return infer_foreign_keys(discover_foreign_keys(spark, data_dir))


def json_discover_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all JSON values from the events and report each nested path's types and frequency."""
    store = JsonStore(spark, new_scratch_path(spark, "store"))
    return store.load(read_table(spark, data_dir, "events"), "props", key="event_id")[
        "paths"
    ]


def _count_rule_violations(
    spark: SparkSession, data_dir: str, *rules: Rule
) -> DataFrame:
    return checks.count_violations(raw_badges(spark, data_dir), rules).drop("rows")


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    measure: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    results = [
        measure(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, results)
