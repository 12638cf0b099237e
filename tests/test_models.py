"""Test models with independently computed holdout metrics on the sample tables, and on edge cases."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableprep.models.anomalies import score_accounts
from tableprep.models.forecast import forecast_awards
from tableprep.models.imputation import impute_classes
from tableprep.models.recommendations import recommend
from tableprep.models.returning import predict_return
from tableprep.models.segments import segment_users
from tableprep.models.topics import find_topics
from tableprep.queries import inputs
from tests.support import (
    parse_timestamp,
    award,
    to_multiset,
    create_cleaned_df,
    raw,
    collect_rows,
)


@pytest.fixture(scope="module")
def awards(spark, data_root):
    return inputs.awards(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def past(awards):
    return awards.where(F.col("badge_year") < 2024)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_imputation_matches_baseline_without_label_leakage(spark, data_root):
    raw_df = inputs.raw_badges(spark, f"{data_root}/sf0.01")
    report = impute_classes(raw_df)
    train_class_counts = defaultdict(Counter)
    for id, name, badge_class in collect_rows(raw_df, "_id", "_name", "_class"):
        if badge_class in (1, 2, 3) and name is not None and (id is None or id % 5):
            train_class_counts[name.strip(" ").lower()][badge_class] += 1
    test_pdf = report["predictions"].where("row_role = 'test'").toPandas()
    majority_class = {
        name: min(counts, key=lambda c: (-counts[c], c))
        for name, counts in train_class_counts.items()
    }
    baseline_accuracy = (
        test_pdf["name"].map(majority_class).fillna(3) == test_pdf["raw_class"]
    ).mean()
    accuracy = (test_pdf["predicted_class"] == test_pdf["raw_class"]).mean()
    assert accuracy >= baseline_accuracy - 0.005
    assert collect_rows(report["accuracy"]) == [
        pytest.approx((len(test_pdf), accuracy, baseline_accuracy))
    ]

    is_test = (F.col("_id") % 5 == 0) & F.col("_class").isin(1, 2, 3)
    masked_df = raw_df.withColumn(
        "_class", F.when(is_test, 1).otherwise(F.col("_class"))
    )
    assert to_multiset(
        impute_classes(masked_df)["predictions"].drop("raw_class")
    ) == to_multiset(report["predictions"].drop("raw_class"))


def test_imputation_handles_null_and_out_of_range_values(spark):
    rows = [
        *[award(None, name="both", badge_class=1, tag=True)] * 3,
        *[award(1, name="Both", badge_class=2)] * 4,
        award(-5, name="both", tag=True),
        award(2, name="both", badge_class=3_000_000_000, tag=None),
        (None,) * 6,
    ]
    assert to_multiset(impute_classes(raw(spark, rows))["predictions"]) == to_multiset(
        [
            ("test", -5, "both", 3, 1),
            ("repair", 2, "both", 3_000_000_000, 2),
            ("repair", None, None, None, 2),
        ]
    )


def test_return_probabilities_meet_recency_baseline_without_leakage(awards, past):
    report = predict_return(awards, 2024)
    users_pdf = report["predictions"].toPandas().set_index("user_id").sort_index()
    auc, baseline_auc = (
        area_under_curve(users_pdf[score_col], users_pdf["returned"])
        for score_col in ("probability", "last_date")
    )
    brier_score = ((users_pdf["probability"] - users_pdf["returned"]) ** 2).mean()
    baseline_brier_score = users_pdf["returned"].var(ddof=0)
    assert auc >= baseline_auc - 0.01 and brier_score <= 0.8 * baseline_brier_score
    assert collect_rows(report["quality"]) == [
        pytest.approx(
            (len(users_pdf), brier_score, baseline_brier_score, auc, baseline_auc)
        )
    ]
    past_only_pdf = (
        predict_return(past, 2024)["predictions"]
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert np.allclose(
        past_only_pdf["probability"], users_pdf["probability"], atol=1e-6
    )


def test_return_probability_uses_default_without_training_data(spark):
    rows = [
        award(user=0, date="2023-05-01"),
        award(user=0, date="2024-01-01"),
        award(user=1, date=None),
    ]
    rows += [award(user=-1), award(user=2, date="2024-02-02")]
    assert collect_rows(
        predict_return(create_cleaned_df(spark, rows), 2024)["predictions"]
    ) == [(0, parse_timestamp("2023-05-01"), True, 0.5)]


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(awards):
    report = segment_users(awards)
    users_pdf = report["users"].toPandas()
    features = np.log1p(
        users_pdf[["gold", "silver", "bronze", "tag_awards"]].astype(float)
    )
    centroids = features.groupby(users_pdf["segment"]).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(users_pdf)), users_pdf["segment"]
    ]
    assert list(centroids.index) == list(range(6))
    assert (
        assigned_sq_distances.sum()
        <= 0.25 * ((features - features.mean()) ** 2).sum().sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert dict(collect_rows(report["segments"], "segment", "users")) == dict(
        users_pdf["segment"].value_counts()
    )


@pytest.mark.parametrize("points", [1, 4, 6, 7])
def test_no_segment_is_empty_given_enough_distinct_points(spark, points):
    rows = [award(user=user) for user in range(1, points) for _ in range(user + 1)]
    rows += [award(user=100 + user) for user in range(500)]
    users_df = segment_users(create_cleaned_df(spark, rows), starts=1)["users"]
    assert {segment for (segment,) in collect_rows(users_df, "segment")} == set(
        range(min(points, 6))
    )


def test_recommendations_exclude_earned_badges_and_beat_popularity_baseline(
    awards, past
):
    report = recommend(awards, 2024)
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for user, name, year in collect_rows(
        awards.where("user_id >= 0"), "user_id", "name", "badge_year"
    ):
        if name is not None and year is not None and year <= 2024:
            (history if year < 2024 else holdout)[user].add(name)
    for user, _, name in collect_rows(report["suggestions"]):
        recommended[user].add(name)
    holder_counts = Counter(name for names in history.values() for name in names)
    popular_names = sorted(holder_counts, key=lambda name: (-holder_counts[name], name))
    assert recommended.keys() == history.keys()
    assert all(
        len(names - history[user]) == 5 and names < holder_counts.keys()
        for user, names in recommended.items()
    )

    ground_truth = {
        user: holdout[user] - history[user]
        for user in history
        if holdout[user] - history[user]
    }
    hits = sum(
        bool(new_names & recommended[user]) for user, new_names in ground_truth.items()
    )
    baseline_hits = sum(
        bool(
            new_names
            & set([name for name in popular_names if name not in history[user]][:5])
        )
        for user, new_names in ground_truth.items()
    )
    assert hits > baseline_hits
    assert collect_rows(report["hits"]) == [(len(ground_truth), hits, baseline_hits)]
    assert to_multiset(
        recommend(past.repartition(3), 2024)["suggestions"]
    ) == to_multiset(report["suggestions"])


def test_recommendations_fall_back_to_most_popular_unearned_badges(spark):
    history = {1: "abcdefghij", 2: "abcdefg", 3: "abce", 4: "ab", 5: "a"}
    rows = [
        award(user=user, name=name) for user, names in history.items() for name in names
    ]
    recommended = defaultdict(str)
    suggestions_df = recommend(create_cleaned_df(spark, rows), 2024)["suggestions"]
    for user, rank, name in sorted(collect_rows(suggestions_df)):
        assert rank == len(recommended[user]) + 1
        recommended[user] += name
    assert recommended == {2: "hij", 3: "dfghi", 4: "cedfg", 5: "bcedf"}


def test_rare_badge_ranks_first_through_co_occurrence(spark):
    rng = random.Random(1)
    rows = [award(user=rng.randrange(4000), name=f"n{n % 600}") for n in range(18_000)]
    rows += [
        award(user=5000 + n, name=name) for n in range(15) for name in ("moth", "lamp")
    ]
    rows += [award(user=6000, name="moth")]
    rows += [award(user=7000, name=f"n{n}") for n in range(600)]
    suggestions_df = recommend(create_cleaned_df(spark, rows), 2024)[
        "suggestions"
    ].where("user_id >= 6000")
    recommended = sorted(collect_rows(suggestions_df))
    assert recommended[0] == (6000, 1, "lamp") and recommended[5:] == [
        (7000, 1, "moth"),
        (7000, 2, "lamp"),
    ]


@pytest.mark.parametrize("size", [320, 700])
def test_recommendations_use_co_occurrence_seen_only_in_heavy_users(spark, size):
    background_df = spark.range(220 * (size - 2)).selectExpr(
        f"id DIV {size - 2} AS user_id", f"concat('n', id % {55 * size}) AS name"
    )
    user_badges = [(user, name) for user in range(20) for name in ("moth", "lamp")] + [
        (1000, "moth")
    ]
    user_badges += [(2000 + n, f"common{n % 5}") for n in range(150)]
    awards_df = background_df.union(spark.createDataFrame(user_badges)).withColumn(
        "badge_year", F.lit(2020)
    )
    suggestions_df = recommend(awards_df, 2024)["suggestions"]
    assert collect_rows(
        suggestions_df.where("user_id = 1000 AND place = 1"), "name"
    ) == [("lamp",)]


def test_forecast_learns_seasonality_from_long_term_history(spark):
    def compute_december_to_june_ratio(first_year: int) -> float:
        days = pd.date_range(f"{first_year}-01-01", "2023-12-31").to_pydatetime()
        peak_days = [
            day
            for day in days
            if day.month == 12 and day.year not in (2019, 2020, 2022)
        ]
        rows = [
            award(date=day)
            for day in [*days, *peak_days, parse_timestamp("0001-01-01")]
        ]
        forecast_df = forecast_awards(create_cleaned_df(spark, rows), 2024).where(
            "badge_class = 3"
        )
        forecasts = {
            start.month: n
            for start, n in collect_rows(forecast_df, "month_start", "forecast")
        }
        return forecasts[12] / forecasts[6]

    assert (
        compute_december_to_june_ratio(2019) < 1.1
        and compute_december_to_june_ratio(2009) > 1.9
    )


@pytest.mark.parametrize("tolerance", [0.001, 0.02])
def test_topic_modularity_is_locally_optimal_within_tolerance(awards, tolerance):
    report = find_topics(awards, tolerance)
    tag_awards_df = awards.where("tag_based AND user_id >= 0 AND name IS NOT NULL")
    baskets = defaultdict(set)
    for user, name in collect_rows(tag_awards_df, "user_id", "name"):
        baskets[user].add(name)
    holder_counts = Counter(name for names in baskets.values() for name in names)
    tags = sorted(holder_counts)
    adjacency = np.zeros((len(tags), len(tags)))
    for names in baskets.values():
        indices = [tags.index(name) for name in names]
        adjacency[np.ix_(indices, indices)] += 1 / max(len(names) - 1, 1)
    np.fill_diagonal(adjacency, 0)
    adjacency /= adjacency.sum()
    modularity_matrix = adjacency - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )

    results_by_tag = {
        tag: rest
        for tag, *rest in collect_rows(report["tags"], "tag", "holders", "topic")
    }
    assert {tag: count for tag, (count, _) in results_by_tag.items()} == holder_counts
    names, topic_indices = np.unique(
        [results_by_tag[tag][1] for tag in tags], return_inverse=True
    )
    membership = np.eye(len(names))[topic_indices]
    topic_modularity = membership.T @ modularity_matrix @ membership
    tag_affinity = (
        modularity_matrix - np.diag(np.diag(modularity_matrix))
    ) @ membership
    ((score, baseline),) = collect_rows(report["modularity"])
    assert score == pytest.approx(np.trace(topic_modularity)) and score >= baseline
    assert (
        2 * (topic_modularity - np.diag(np.diag(topic_modularity))).max() <= tolerance
    )
    assert (
        2
        * (tag_affinity - (tag_affinity * membership).sum(axis=1, keepdims=True)).max()
        <= tolerance
    )
    for name, size, top_tags in collect_rows(report["topics"]):
        topic_tags = sorted(
            (tag for tag in tags if results_by_tag[tag][1] == name),
            key=lambda t: -holder_counts[t],
        )
        assert (name, size, top_tags) == (
            topic_tags[0],
            len(topic_tags),
            topic_tags[:5],
        )


def test_two_communities_and_an_isolated_tag_form_separate_topics(spark):
    tags_by_user = {1: "abc", 2: "bc", 3: "xyz", 4: "xyz", 5: "cz", 6: "q", -1: "aq"}
    rows = [
        award(user=user, name=name, tag=True)
        for user, names in tags_by_user.items()
        for name in names
    ]
    report = find_topics(
        create_cleaned_df(spark, [*rows, *rows, award(user=6, name="a")])
    )
    assert dict(collect_rows(report["tags"], "tag", "topic")) == dict(
        zip("abcxyzq", "ccczzzq")
    )
    assert collect_rows(report["modularity"])[0][0] == pytest.approx(
        11 / 13 - (6**2 + 7**2) / 13**2
    )


def test_forecast_meets_prior_year_baseline_without_leakage(awards, past):
    forecast_pdf = forecast_awards(awards, 2024).toPandas()
    errors = (
        forecast_pdf[["forecast", "year_before"]]
        .sub(forecast_pdf["actual"], axis=0)
        .abs()
        .sum()
    )
    assert len(forecast_pdf) == 36 and errors["forecast"] <= errors["year_before"]
    compare_cols = ["badge_class", "month_start", "year_before", "forecast"]
    assert to_multiset(
        forecast_awards(past, 2024).select(*compare_cols)
    ) == to_multiset(forecast_pdf[compare_cols].itertuples(index=False))


def test_forecast_tracks_seasonality_and_trend_but_ignores_backfill(spark):
    def get_daily_count(day) -> int:
        return round(
            (10 + 10 * (day.month == 12)) * 1.2 ** (day.year - 2020 + day.month / 12)
        )

    days = [parse_timestamp("2020-01-01") + timedelta(n) for n in range(1827)]
    rows = [award(date=day) for day in days for _ in range(get_daily_count(day))]
    rows += [award(date="2023-03-03")] * 3000
    rows += [award(date="1970-01-01", badge_class=1), (None,) * 6]
    forecast_pdf = forecast_awards(create_cleaned_df(spark, rows), 2024).toPandas()
    bronze_pdf = forecast_pdf[forecast_pdf["badge_class"] == 3]
    assert np.allclose(bronze_pdf["forecast"], bronze_pdf["actual"], rtol=0.1)
    assert (forecast_pdf[forecast_pdf["badge_class"] != 3]["forecast"] == 0).all()


def test_automated_and_merged_accounts_have_highest_anomaly_scores(spark):
    rng = random.Random(2)
    rows = [(None,) * 6, award(user=0, name=None, date=None)]
    for user in range(1, 400):
        start = parse_timestamp("2012-01-01") + timedelta(rng.randrange(3000))
        for _ in range(rng.randrange(1, 12)):
            date = start + timedelta(rng.randrange(700))
            name = f"n{rng.randrange(30)}"
            badge_class = rng.choice([1, 2, 3, 3])
            rows.append(award(1, user, name, date, badge_class, rng.random() < 0.2))
    rows += [
        award(user=1000, date=parse_timestamp("2020-01-01") + timedelta(minutes=n))
        for n in range(500)
    ]
    rows += [
        award(user=1001, name=year, date=f"{year}-01-01") for year in ("2009", "2024")
    ]
    ranked = collect_rows(
        score_accounts(create_cleaned_df(spark, rows)), "user_id", "reason", "score"
    )
    assert len(ranked) == 402 and all(np.isfinite(score) for *_, score in ranked)
    assert {user for user, *_ in ranked[:2]} == {1000, 1001}
    assert (1001, "active_span") in [row[:2] for row in ranked[:2]]
