"""Analytics and model queries over the cleaned awards."""

from pyspark.sql import DataFrame, SparkSession

from tableprep.badges import activity, affinity, rankings
from tableprep.models import (
    anomalies,
    forecast,
    imputation,
    recommendations,
    returning,
    segments,
    topics,
)
from tableprep.queries.inputs import awards, raw_badges

# The last complete year in the dump. Models are trained on earlier data and evaluated on this year.
TEST_YEAR = 2024


def year_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count awards and distinct recipients by year and class, with subtotals and a grand total."""
    return activity.year_class_totals(awards(spark, data_dir))


def monthly_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count awards, active users and new users per month."""
    return activity.monthly_awards(awards(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each yearly cohort that still earns badges in later years."""
    return activity.cohort_retention(awards(spark, data_dir))


def time_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many users in each yearly cohort earn a gold badge and how long it takes."""
    return activity.time_to_gold(awards(spark, data_dir))


def top_badges_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most awarded badges per year."""
    return rankings.top_badges_per_year(awards(spark, data_dir))


def user_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's medal counts and rank."""
    return rankings.build_medal_table(awards(spark, data_dir))


def tag_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three users per tag."""
    return rankings.tag_leaders(awards(spark, data_dir))


def badge_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for pairs of badges held by the same users."""
    return affinity.compute_co_occurrence(awards(spark, data_dir))


def frequent_badge_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four badges held by at least 2% of users."""
    return affinity.find_frequent_badge_sets(awards(spark, data_dir))


def next_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each badge, return the three badges that users most often earn next."""
    return affinity.get_top_next_badges(awards(spark, data_dir))


def frequent_award_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badge sequences of any length shared by at least 1% of users."""
    return affinity.find_frequent_sequences(awards(spark, data_dir))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts with near-identical badge sets and pick a representative per cluster."""
    return affinity.find_similar_accounts(awards(spark, data_dir))


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into topics based on the badge recipients they share."""
    return topics.find_topics(awards(spark, data_dir))["tags"]


def impute_badge_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class for rows where it is missing or invalid, and for a held-out test set."""
    return imputation.impute_classes(raw_badges(spark, data_dir))["predictions"]


def predict_user_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability of earning a badge in the test year and the actual outcome."""
    return returning.predict_return(awards(spark, data_dir), TEST_YEAR)["predictions"]


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of six segments based on badge mix and count."""
    return segments.segment_users(awards(spark, data_dir))["users"]


def recommend_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five badges per user for the test year."""
    return recommendations.recommend(awards(spark, data_dir), TEST_YEAR)["suggestions"]


def forecast_monthly_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test year's monthly awards per class, alongside actual and prior-year counts."""
    return forecast.forecast_awards(awards(spark, data_dir), TEST_YEAR)


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by the anomaly score of their award history, most anomalous first."""
    return anomalies.score_accounts(awards(spark, data_dir))
