"""Predict the class of awards whose class is missing or invalid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.badges.spec import BADGES, BRONZE, CLASS, BADGE_CLASSES, has_class
from tableprep.operators.cleaning import clean, typed
from tableprep.operators.joins import lookup
from tableprep.plans.report import Report
from tableprep.sources.scratch import materialize

# Weight of the prior (a name's overall class distribution), as a pseudocount of rows.
_PRIOR_ROWS = 2


def impute_classes(
    raw: DataFrame, test_every: int = 5, report_to: str | None = None
) -> Report:
    """Train on rows with a valid class, then predict classes for the rest and a held-out test set.

    Valid rows whose id is a multiple of ``test_every`` are held out. The model counts classes per
    name and tag flag, smoothed towards the name's overall class distribution, since a name can be
    both a tag and a named badge. An unseen name gets the most frequent class for its flag.

    ``predictions`` has one row per ``test`` or ``repair`` row. ``accuracy`` compares the model on
    the test rows with a baseline that always predicts the name's most frequent class.
    """
    awards = clean(typed(raw, [CLASS]), BADGES, keep=[CLASS.raw])
    split = F.when(
        has_class(), F.when(F.col("id") % test_every == 0, "test").otherwise("train")
    )
    awards = awards.withColumn("row_role", F.coalesce(split, F.lit("repair")))
    is_tag = F.coalesce("tag_based", F.lit(False))
    is_training = F.col("row_role") == "train"

    kind_filters = {"tag": is_tag, "named": ~is_tag}
    counts = materialize(
        awards.filter(is_training)
        .groupBy("name")
        .agg(
            *[
                F.count_if(condition & (F.col("badge_class") == n)).alias(f"{kind}_{n}")
                for kind, condition in kind_filters.items()
                for n in BADGE_CLASSES
            ]
        )
    )
    class_counts = {n: F.col(f"tag_{n}") + F.col(f"named_{n}") for n in BADGE_CLASSES}
    prior = {
        n: _PRIOR_ROWS * class_counts[n] / sum(class_counts.values())
        for n in BADGE_CLASSES
    }
    smoothed = {
        kind: {n: F.col(f"{kind}_{n}") + prior[n] for n in BADGE_CLASSES}
        for kind in kind_filters
    }
    model = counts.select(
        "name",
        _argmax_class(class_counts).alias("commonest"),
        *[_argmax_class(scores).alias(kind) for kind, scores in smoothed.items()],
    )
    totals = counts.agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    ).first()
    fallback = {
        kind: max(BADGE_CLASSES, key=lambda n: (totals[f"{kind}_{n}"] or 0, n))
        for kind in kind_filters
    }

    model_prediction = (
        F.when(is_tag, F.col("tag"))
        .when(F.col("tag_based").isNull(), F.col("commonest"))
        .otherwise(F.col("named"))
    )
    predicted = F.coalesce(
        model_prediction, F.when(is_tag, fallback["tag"]).otherwise(fallback["named"])
    )
    scored = lookup(awards.filter(~is_training), model, ["name"]).select(
        "row_role",
        "id",
        "name",
        F.col(CLASS.raw).alias("raw_class"),
        predicted.alias("predicted_class"),
        F.coalesce("commonest", F.lit(BRONZE)).alias("baseline_class"),
    )
    predictions_by_metric = {
        "accuracy": F.col("predicted_class"),
        "baseline_accuracy": F.col("baseline_class"),
    }
    accuracy = scored.filter(F.col("row_role") == "test").agg(
        F.count("*").alias("test_rows"),
        *[
            F.avg((prediction == F.col("raw_class")).cast("int")).alias(name)
            for name, prediction in predictions_by_metric.items()
        ],
    )
    report = Report(accuracy=accuracy).fetch().save(report_to)
    return Report(report, predictions=scored.drop("baseline_class"))


def _argmax_class(scores: dict[int, Column]) -> Column:
    """Return the class with the highest score, breaking ties by the lowest class number."""
    max_score = F.greatest(*scores.values())
    return F.coalesce(*[F.when(score == max_score, n) for n, score in scores.items()])
