"""Data quality checks that span multiple rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.badges.spec import SYSTEM_USER_ID, has_class
from tableprep.functions.times import truncate_to_day
from tableprep.operators.clustering import cluster_by_shared_values, cluster_typos
from tableprep.operators.joins import lookup
from tableprep.operators.profiling import group_sizes
from tableprep.sources.scratch import materialize


def system_user_badges(awards_df: DataFrame) -> DataFrame:
    """Count the system user's awards by badge name."""
    return group_sizes(awards_df.filter(F.col("user_id") == SYSTEM_USER_ID), "name")


def find_class_conflicts(awards_df: DataFrame) -> DataFrame:
    """Find named badges recorded under multiple classes, along with their most frequent class.

    Tag badges are excluded because they legitimately occur in every class.
    """
    named_badges_df = awards_df.filter(
        ~F.col("tag_based") & F.col("name").isNotNull() & has_class()
    )
    class_stats_df = (
        group_sizes(named_badges_df, "name", "badge_class")
        .groupBy("name")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").cast("int").alias("classes"),
            F.min_by("badge_class", F.struct(-F.col("n"), "badge_class")).alias(
                "usual_class"
            ),
            (F.sum("n") - F.max("n")).alias("other_rows"),
        )
    )
    return class_stats_df.filter(F.col("classes") > 1)


def find_misspelled_names(awards_df: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster names transitively by single-character edits and propose the most frequent spelling.

    Short names are excluded because short tags can legitimately differ by one character.
    """
    name_counts_df = group_sizes(awards_df, "name").filter(
        F.length("name") >= min_length
    )
    members_df = materialize(cluster_typos(name_counts_df, "name"))
    clusters_df = members_df.groupBy("cluster").agg(
        F.min_by("name", F.struct(-F.col("n"), "name")).alias("proposed_name"),
        F.count("*").alias("group_size"),
    )
    return lookup(members_df, clusters_df, ["cluster"], "inner").drop("cluster")


def find_duplicate_records(awards_df: DataFrame) -> DataFrame:
    """Cluster the ids of duplicate awards, matching transitively on user, timestamp and name."""
    members_df = cluster_by_shared_values(
        awards_df, "id", ["user_id", "date", "name"]
    ).toDF("id", "cluster_id")
    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    joined_df = lookup(members_df, cluster_sizes_df, ["cluster_id"], "inner")
    return joined_df.select("id", "cluster_id", "cluster_size")


def find_volume_outliers(
    awards_df: DataFrame, weeks: int = 8, tolerance: int = 5
) -> DataFrame:
    """Find days with over twice or under half the baseline award count, allowing for ``tolerance``.

    The ``baseline`` is the median for the same weekday over the preceding ``weeks``. Each daily
    count is exploded onto the later days whose baseline includes it. This covers days with no
    awards without building a date spine, which outlier dates could stretch across centuries.
    """
    daily_df = group_sizes(
        awards_df.select(truncate_to_day(F.col("date")).alias("day")).dropna(), "day"
    )
    n = F.col("n")
    week_offset = F.col("later")
    baseline = F.col("baseline")
    exploded_df = daily_df.select(
        "*",
        F.max("day").over(Window.partitionBy()).alias("last_day"),
        F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("later"),
    ).withColumn("award_day", F.date_add("day", 7 * week_offset))

    prior_counts = F.collect_list(F.when(week_offset > 0, n))
    sorted_counts = F.sort_array(prior_counts, asc=False)
    middle_values = [
        F.coalesce(F.get(sorted_counts, i), F.lit(0))
        for i in ((weeks - 1) // 2, weeks // 2)
    ]
    baseline_df = (
        exploded_df.filter(F.col("award_day") <= F.col("last_day"))
        .groupBy("award_day")
        .agg(
            F.sum(F.when(week_offset == 0, n).otherwise(0)).alias("n"),
            (sum(middle_values) / 2).alias("baseline"),
        )
    )
    outlier_kind = F.when(n > 2 * baseline + tolerance, "spike").when(
        baseline > 2 * n + tolerance, "drop"
    )
    return baseline_df.withColumn("kind", outlier_kind).filter(
        F.col("kind").isNotNull()
    )
