"""Leaderboards of badges and users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.badges.spec import BADGE_CLASSES, has_class, has_user, medal_counts
from tableprep.operators.joins import lookup
from tableprep.operators.ordering import top_n_per_group, with_exclusive_running_total
from tableprep.operators.profiling import group_sizes
from tableprep.sources.scratch import materialize


def top_badges_per_year(awards_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's ``k`` most awarded badges, with distinct holders and share of awards."""
    valid_df = awards_df.filter(F.col("date").isNotNull() & F.col("name").isNotNull())
    counts_df = valid_df.groupBy("badge_year", "name").agg(
        F.count("*").alias("n"), F.count_distinct("user_id").alias("holders")
    )
    top_df = top_n_per_group(counts_df, ["badge_year"], [F.desc("n"), F.col("name")], k)
    yearly_totals_df = valid_df.groupBy("badge_year").agg(
        F.count("*").alias("year_rows")
    )
    share = (F.col("n") / F.col("year_rows")).alias("share")
    ranked_df = top_df.join(yearly_totals_df, "badge_year")
    return ranked_df.select("badge_year", "place", "name", "n", "holders", share)


def build_medal_table(awards_df: DataFrame) -> DataFrame:
    """Return each user's medal counts, distinct badge count, date range and rank (``place``).

    Tied users share a rank. To avoid sorting all users, only the distinct combinations of gold,
    silver and bronze counts are ranked, each weighted by its number of users.
    """
    user_stats_df = materialize(
        awards_df.filter(has_user())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("awards"),
            *medal_counts(),
            F.count_distinct("name").alias("names"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    medal_cols = ["gold", "silver", "bronze"]
    medal_groups_df = materialize(group_sizes(user_stats_df, *medal_cols))
    cumulative_df = with_exclusive_running_total(
        medal_groups_df, medal_cols, F.col("n"), "behind"
    )
    rank = user_stats_df.count() - F.col("behind") - F.col("n") + 1
    ranks_df = materialize(cumulative_df.select(*medal_cols, rank.alias("place")))
    return lookup(user_stats_df, ranks_df, medal_cols, "inner").select(
        *user_stats_df.columns, "place"
    )


def tag_leaders(awards_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` users per tag, ranked by best class, then by who reached it first."""
    tag_awards_df = awards_df.filter(
        F.col("tag_based")
        & F.col("name").isNotNull()
        & F.col("date").isNotNull()
        & has_class()
        & has_user()
    )
    # One min per class allows hash aggregation; a min over structs would force sort aggregation.
    first_date_by_class = {
        n: F.min(F.when(F.col("badge_class") == n, F.col("date")))
        for n in BADGE_CLASSES
    }
    standings_df = materialize(
        tag_awards_df.groupBy(F.col("name").alias("tag"), "user_id").agg(
            F.min("badge_class").alias("best_class"),
            F.coalesce(*first_date_by_class.values()).alias("reached_at"),
        )
    )
    sort_cols = [F.col("best_class"), F.col("reached_at"), F.col("user_id")]
    holder_counts_df = standings_df.groupBy("tag").agg(F.count("*").alias("holders"))
    return (
        top_n_per_group(standings_df, ["tag"], sort_cols, k)
        .join(holder_counts_df, "tag")
        .select("tag", "place", "user_id", "best_class", "reached_at", "holders")
    )
