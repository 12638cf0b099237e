"""Badge co-occurrence, sequential pattern mining and account similarity."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.badges.spec import has_user
from tableprep.operators.itemsets import frequent_sets
from tableprep.operators.joins import lookup
from tableprep.operators.ordering import top_n_per_group, with_next
from tableprep.operators.profiling import group_sizes
from tableprep.operators.sequences import frequent_sequences
from tableprep.operators.similarity import similar_groups
from tableprep.sources.scratch import materialize, temporary_tables


def get_user_badge_pairs(awards_df: DataFrame) -> DataFrame:
    """Return distinct pairs of valid user id (``owner``) and badge name (``item``)."""
    valid_df = awards_df.filter(has_user() & F.col("name").isNotNull())
    return valid_df.select(
        F.col("user_id").alias("owner"), F.col("name").alias("item")
    ).distinct()


def find_frequent_badge_sets(
    awards_df: DataFrame,
    max_size: int = 4,
    min_users: int = 10,
    min_support: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Find badge itemsets that meet both the ``min_users`` and ``min_support`` thresholds."""
    itemsets_df, user_count = _mine_frequent_itemsets(
        awards_df, max_size, min_users, min_support
    )
    return itemsets_df.select(
        F.col("items").alias("names"),
        F.size("items").alias("set_size"),
        "holders",
        (F.col("holders") / max(user_count, 1)).alias("support"),
    )


def compute_co_occurrence(
    awards_df: DataFrame, min_users: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return frequent badge pairs and their ``lift`` (observed over expected co-occurrence)."""
    itemsets_df, user_count = _mine_frequent_itemsets(
        awards_df, 2, min_users, min_support
    )
    items = F.col("items")
    singletons_df = itemsets_df.filter(F.size(items) == 1).select(items[0], "holders")
    pairs_df = itemsets_df.filter(F.size(items) == 2).select(
        items[0], items[1], "holders"
    )
    pairs_df = pairs_df.toDF("name_a", "name_b", "both_users")
    for side in "ab":
        pairs_df = lookup(
            pairs_df,
            singletons_df.toDF(f"name_{side}", f"users_{side}"),
            [f"name_{side}"],
        )
    lift = (
        F.col("both_users")
        * float(user_count)
        / (F.col("users_a").cast("double") * F.col("users_b"))
    )
    return pairs_df.select(
        "name_a", "name_b", "both_users", "users_a", "users_b", lift.alias("lift")
    )


def get_top_next_badges(awards_df: DataFrame, k: int = 3) -> DataFrame:
    """For each badge, return the ``k`` badges that users most often earn next.

    A user's awards are ordered by date, then id (nulls last), then name. Histories are range
    partitioned into roughly equal sizes, so a skewed account is spread across many tasks.
    """
    sort_cols = ["user_id", "date", "lacks_id", "id", "name"]
    valid_df = awards_df.filter(
        has_user() & F.col("date").isNotNull() & F.col("name").isNotNull()
    )
    with temporary_tables(awards_df.sparkSession) as materialize_temp:
        history_df = materialize_temp(
            group_sizes(
                valid_df.withColumn("lacks_id", F.col("id").isNull()), *sort_cols
            )
        )
        adjacent_df = with_next(history_df, sort_cols).filter(
            F.col("next.user_id") == F.col("user_id")
        )
        # Duplicate rows sort next to each other, so n copies add n - 1 self-transitions.
        self_transitions_df = history_df.filter(F.col("n") > 1).select(
            "name", "name", F.col("n") - 1
        )
        transitions_df = adjacent_df.select("name", "next.name", F.lit(1)).union(
            self_transitions_df
        )
        transitions_df = transitions_df.toDF("name", "next_name", "n")
        counts_df = materialize(
            transitions_df.groupBy("name", "next_name").agg(F.sum("n").alias("n"))
        )
    top_df = top_n_per_group(counts_df, ["name"], [F.desc("n"), F.col("next_name")], k)
    totals_df = counts_df.groupBy("name").agg(F.sum("n").alias("steps"))
    share = (F.col("n") / F.col("steps")).alias("share")
    return top_df.join(totals_df, "name").select(
        "name", "place", "next_name", "n", share
    )


def find_frequent_sequences(
    awards_df: DataFrame, min_users: int = 10, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find frequent sequential patterns of two or more badges, allowing gaps.

    Timestamps must strictly increase. ``support`` is relative to users with a dated, named award.
    """
    valid_df = awards_df.filter(has_user()).select("user_id", "name", "date").dropna()
    with temporary_tables(awards_df.sparkSession) as materialize_temp:
        events_df = materialize_temp(valid_df.toDF("owner", "item", "time"))
        user_count = events_df.select("owner").distinct().count()
        patterns_df = frequent_sequences(
            events_df, max(min_users, ceil(min_support * user_count))
        )
    return patterns_df.filter(F.size("items") > 1).select(
        F.col("items").alias("names"),
        F.size("items").alias("entries"),
        "followers",
        (F.col("followers") / max(user_count, 1)).alias("support"),
    )


def find_similar_accounts(
    awards_df: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Cluster users linked by badge sets with a Jaccard similarity of at least ``threshold``."""
    clusters_df = similar_groups(get_user_badge_pairs(awards_df), threshold)
    return clusters_df.withColumnsRenamed({"owner": "user_id", "size": "names"})


def _mine_frequent_itemsets(
    awards_df: DataFrame, max_size: int, min_users: int, min_support: Fraction
) -> tuple[DataFrame, int]:
    """Return the frequent badge itemsets and the user count that support is measured against."""
    with temporary_tables(awards_df.sparkSession) as materialize_temp:
        user_badges_df = materialize_temp(get_user_badge_pairs(awards_df))
        user_count = user_badges_df.select("owner").distinct().count()
        return (
            frequent_sets(
                user_badges_df, max(min_users, ceil(min_support * user_count)), max_size
            ),
            user_count,
        )
