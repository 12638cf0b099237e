"""Queries for the cleaning pipeline, its individual steps and remaining data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.badges import BADGES, hygiene, spec
from tableprep.operators import cleaning
from tableprep.operators.comparing import reconcile_counts
from tableprep.plans.publish import report_cleaning
from tableprep.queries.inputs import awards, raw_badges
from tableprep.sources.tables import read_table


def clean_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the dump into the seven-column output schema without dropping rows."""
    return awards(spark, data_dir)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first cleaning step: rename and cast the columns."""
    return cleaning.conform(raw_badges(spark, data_dir), BADGES.fields)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second cleaning step: trim and lowercase the name in each raw row."""
    return cleaning.normalize_text(raw_badges(spark, data_dir), spec.NAME.raw)


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the third cleaning step: add the year partition column to the raw rows."""
    return cleaning.with_year(raw_badges(spark, data_dir), spec.DATE.raw, BADGES.year)


def conform_text_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the all-string dump and list the columns that failed type conversion in each row."""
    raw = read_table(spark, data_dir, "badges_text")
    flagged = raw.withColumn(
        "failed_columns", cleaning.failed_columns(raw, BADGES.fields)
    )
    return cleaning.clean(flagged, BADGES, keep=["failed_columns"])


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts before and after cleaning."""
    raw = raw_badges(spark, data_dir)
    return reconcile_counts(raw, cleaning.clean(raw, BADGES))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaning report and return its row, notice and year counts."""
    return report_cleaning(raw_badges(spark, data_dir), BADGES)["counts"]


def system_user_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the badges awarded to the system user."""
    return hygiene.system_user_badges(awards(spark, data_dir))


def name_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find named badges that are recorded under more than one class."""
    return hygiene.find_class_conflicts(awards(spark, data_dir))


def name_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names that differ by single-character typos and pick a canonical spelling."""
    return hygiene.find_misspelled_names(awards(spark, data_dir))


def duplicate_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of ids that refer to the same award."""
    return hygiene.find_duplicate_records(awards(spark, data_dir))


def daily_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high or low award volume, such as backfills and outages."""
    return hygiene.find_volume_outliers(awards(spark, data_dir))
