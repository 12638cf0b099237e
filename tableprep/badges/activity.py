"""Time series and cohort metrics for badge awards.

Window functions here run on rows pre-aggregated by day, month or year, so window partition sizes
are bounded by the date range even for very active accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.badges.spec import GOLD, has_user
from tableprep.functions.times import truncate_to_day, truncate_to_month
from tableprep.operators.profiling import group_sizes
from tableprep.sources.local import create_local_df


def year_class_totals(awards_df: DataFrame) -> DataFrame:
    """Count awards and exact distinct users by year and class. ``grain`` labels the subtotals."""
    grain_labels = F.lit(["year_class", "year", "class", "total"])
    cube_df = awards_df.cube("badge_year", "badge_class").agg(
        F.get(grain_labels, F.grouping_id().cast("int")).alias("grain"),
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("users"),
    )
    # cube() emits no grand total for empty input, so add a zero row.
    zero_total_df = create_local_df(
        awards_df.sparkSession, [("total", 0, 0)], "grain string, n int, users int"
    )
    return (
        cube_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("grain", "badge_year", "badge_class")
        .agg(F.sum("n").alias("n"), F.sum("users").alias("users"))
    )


def monthly_awards(awards_df: DataFrame) -> DataFrame:
    """Compute monthly awards, active and new users, a running total and year-over-year growth."""
    dated_df = awards_df.filter(F.col("date").isNotNull()).select(
        truncate_to_month(F.col("date")).alias("month_start"),
        F.when(has_user(), F.col("user_id")).alias("user_id"),
    )
    is_first_month = F.col("month_start") == F.min("month_start").over(
        Window.partitionBy("user_id")
    )
    monthly_df = (
        group_sizes(dated_df, "month_start", "user_id")
        .withColumn("is_new", is_first_month & F.col("user_id").isNotNull())
        .groupBy("month_start")
        .agg(
            F.sum("n").alias("n"),
            F.count("user_id").alias("users"),
            F.count_if("is_new").alias("new_users"),
        )
    )
    month_window = Window.orderBy(12 * F.year("month_start") + F.month("month_start"))
    return monthly_df.withColumns(
        {
            "running_total": F.sum("n").over(month_window),
            "yearly_growth": F.col("n")
            / F.sum("n").over(month_window.rangeBetween(-12, -12)),
        }
    )


def cohort_retention(awards_df: DataFrame) -> DataFrame:
    """Compute the fraction of each yearly cohort earning a badge at each ``years_later`` offset."""
    user_years_df = (
        awards_df.filter(has_user() & F.col("date").isNotNull())
        .select("user_id", "badge_year")
        .distinct()
        .withColumn(
            "cohort_year", F.min("badge_year").over(Window.partitionBy("user_id"))
        )
    )
    active_users_df = user_years_df.groupBy(
        "cohort_year", (F.col("badge_year") - F.col("cohort_year")).alias("years_later")
    ).agg(F.count("*").alias("active_users"))
    # Every user is active in their first year, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_year"))
    return active_users_df.withColumn("cohort_users", cohort_size).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def time_to_gold(awards_df: DataFrame) -> DataFrame:
    """Count users who reach gold per cohort, with the exact median and p90 days to first gold."""
    day = truncate_to_day(F.col("date"))
    gold_day = F.when(F.col("badge_class") == GOLD, day)
    days_to_gold_df = (
        awards_df.filter(has_user() & F.col("date").isNotNull())
        .groupBy("user_id")
        .agg(F.min(day).alias("start"), F.min(gold_day).alias("gold"))
        .select(
            F.year("start").alias("cohort_year"),
            F.datediff("gold", "start").alias("wait"),
        )
    )
    cohort_window = Window.partitionBy("cohort_year")
    gold_user_count = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    histogram_df = group_sizes(days_to_gold_df, "cohort_year", "wait").withColumns(
        {
            "reached": F.sum(gold_user_count).over(cohort_window.orderBy("wait")),
            "gold_users": F.sum(gold_user_count).over(cohort_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("reached") >= percent * F.col("gold_users"), F.col("wait")
            )
        )

    return histogram_df.groupBy("cohort_year").agg(
        F.sum("n").alias("users"),
        F.max("gold_users").alias("gold_users"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
