"""Sketch and sampling queries for dumps too large to count exactly or read in full."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.badges import BADGES, spec
from tableprep.operators import sketches
from tableprep.operators.cleaning import with_year
from tableprep.operators.sampling import stratified_sample
from tableprep.queries.inputs import awards, raw_badges
from tableprep.sources.parquet import write_parquet
from tableprep.sources.scratch import new_scratch_path


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.approx_cardinalities(raw_badges(spark, data_dir))


def approx_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly user sketches, then estimate distinct users per month, per year and overall."""
    monthly_sketches = sketches.monthly_sketches(
        awards(spark, data_dir), "date", "user_id"
    )
    stored = write_parquet(monthly_sketches, new_scratch_path(spark, "sketches")).read()
    return sketches.distinct_by_period(stored).withColumnRenamed(
        "approx_distinct", "approx_users"
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly user sketches, then estimate the users shared, lost and gained between years."""
    awards_with_year = awards(spark, data_dir).withColumnRenamed(BADGES.year, "year")
    yearly_sketches = sketches.set_sketches(awards_with_year, "year", "user_id")
    stored = write_parquet(yearly_sketches, new_scratch_path(spark, "sketches")).read()
    return sketches.set_overlaps(stored, "year")


def approx_date_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate date percentiles per class, as a range check that is robust to outliers."""
    awards_with_class = awards(spark, data_dir).filter(spec.has_class())
    percents = (1, 5, 25, 50, 75, 95, 99)
    estimates = sketches.approx_time_percentiles(
        awards_with_class, "date", "badge_class", percents
    )
    return estimates.withColumnRenamed("approx_time", "approx_date")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids, users and names appear in at least 1% of rows and cause data skew."""
    columns = [field.raw for field in (spec.ID, spec.USER, spec.NAME)]
    return sketches.approx_frequent_values(raw_badges(spark, data_dir), columns)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified random sample of 20 raw rows per year and class for manual review."""
    raw_with_year = with_year(raw_badges(spark, data_dir), spec.DATE.raw, BADGES.year)
    sample = stratified_sample(raw_with_year, [BADGES.year, spec.CLASS.raw], 20)
    return sample.select(BADGES.year, "stratum_rows", *BADGES.raw_columns)
