"""Compute per-user anomaly scores from award history."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.badges.spec import GOLD, has_user
from tableprep.functions.times import truncate_to_day
from tableprep.sources.scratch import materialize

# SQL expression for each feature, over per-user counts. Shares are smoothed towards zero with
# pseudocounts, so that a user with a single gold badge is not an outlier.
_FEATURE_EXPRESSIONS = {
    "volume": "log1p(awards)",
    "busiest_day": "log1p(busiest_day)",
    "awards_per_active_day": "log((awards + 5) / (active_days + 5))",
    "repeated_names": "log((awards + 5) / (names + 5))",
    "active_span": "span_days / 365",
    "gold_share": "gold / (awards + 10)",
    "tag_share": "tag_awards / (awards + 10)",
}
# Added to the correlation matrix diagonal so that nearly collinear features do not inflate scores.
_RIDGE_PENALTY = 0.05


def score_accounts(awards: DataFrame) -> DataFrame:
    """Return each user's counts, anomaly ``score`` and ``reason``, sorted by descending score.

    The score is the Mahalanobis distance from the mean over features such as volume, award rate,
    repetition and active span; most users score under 4. Automated accounts stand out by rate and
    repetition, and merged accounts by a span out of proportion to their volume. ``reason`` names
    the feature with the largest absolute z-score.
    """
    users = materialize(_aggregate_user_activity(awards.filter(has_user())))
    features = list(_FEATURE_EXPRESSIONS.values())
    pairs = [(i, j) for i in range(len(features)) for j in range(i + 1)]
    moments = users.selectExpr(
        *[f"avg({feature})" for feature in features],
        *[f"covar_pop({features[i]}, {features[j]})" for i, j in pairs],
    ).first()
    moments = np.nan_to_num(np.array(moments, dtype=float))
    means = moments[: len(features)]
    covariance = np.zeros((len(features),) * 2)
    for (i, j), value in zip(pairs, moments[len(features) :]):
        covariance[i, j] = covariance[j, i] = value

    stddevs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    correlation = covariance / np.outer(stddevs, stddevs) + _RIDGE_PENALTY * np.eye(
        len(features)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(correlation))
    z_scores = {
        f"z_{name}": F.expr(f"({feature} - {mean}D) / {stddev}D")
        for (name, feature), mean, stddev in zip(
            _FEATURE_EXPRESSIONS.items(), means, stddevs
        )
    }
    whitened_exprs = [
        " + ".join(f"{w}D * {z}" for w, z in zip(row, z_scores)) for row in whitening
    ]
    score = F.expr(f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)})")
    deviations = [
        F.struct(F.abs(f"z_{n}").alias("z"), F.lit(n).alias("trait"))
        for n in _FEATURE_EXPRESSIONS
    ]
    max_deviation = F.greatest(*deviations)
    scored = users.withColumns(z_scores).select(
        *users.columns, score.alias("score"), max_deviation["trait"].alias("reason")
    )
    return scored.orderBy(F.desc("score"), "user_id")


def _aggregate_user_activity(awards: DataFrame) -> DataFrame:
    daily_counts = awards.groupBy(
        "user_id", truncate_to_day(F.col("date")).alias("day")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("badge_class") == GOLD).alias("gold"),
        F.count_if("tag_based").alias("tag_awards"),
    )
    activity = daily_counts.groupBy("user_id").agg(
        F.sum("n").alias("awards"),
        F.sum("gold").alias("gold"),
        F.sum("tag_awards").alias("tag_awards"),
        F.count("day").alias("active_days"),
        F.max(F.when(F.col("day").isNotNull(), F.col("n")).otherwise(0)).alias(
            "busiest_day"
        ),
        F.coalesce(F.datediff(F.max("day"), F.min("day")), F.lit(0)).alias("span_days"),
    )
    name_counts = awards.groupBy("user_id").agg(F.count_distinct("name").alias("names"))
    return activity.join(name_counts, "user_id")
