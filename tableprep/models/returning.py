"""Predict which users will earn a badge in the coming year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.badges.spec import has_user
from tableprep.functions.times import truncate_to_day, start_of_year, to_micros
from tableprep.plans.report import Report, run_concurrently
from tableprep.sources.scratch import materialize

# Lookback windows for award counts, in days before the start of the prediction year.
_LOOKBACK_DAYS = (30, 90, 180, 365, 730, 1460)
_FEATURES = [
    "idle",
    "idle_years",
    "tenure",
    "awards",
    *[f"last_{days}" for days in _LOOKBACK_DAYS],
]


def predict_return(
    awards: DataFrame, year: int, report_to: str | None = None
) -> Report:
    """Predict the ``probability`` of an award in ``year`` for each user with an earlier award.

    A logistic regression on recency, tenure and recent volume is trained with the cutoff set one
    year earlier, so no data from ``year`` or later leaks into the probabilities.

    ``predictions`` also includes the ``returned`` label. ``quality`` compares ROC AUC with ranking
    by ``last_date``, and mean squared error with the best constant predictor.
    """
    valid_awards = awards.filter(has_user() & F.col("date").isNotNull())
    user_features = materialize(
        valid_awards.groupBy("user_id").agg(
            _build_features_and_label(year - 1).alias("earlier"),
            _build_features_and_label(year).alias("current"),
        )
    )
    train_df, test_df = (
        user_features.select("user_id", f"{period}.*").filter(
            F.col("last_date").isNotNull()
        )
        for period in ("earlier", "current")
    )
    scored = _fit_and_predict(train_df, test_df)
    predictions = materialize(
        scored.select("user_id", "last_date", "returned", "probability")
    )
    report = Report(quality=_evaluate_predictions(predictions)).fetch().save(report_to)
    return Report(report, predictions=predictions)


def _build_features_and_label(year: int) -> Column:
    """Aggregate a user's features as of the start of ``year``, plus the ``returned`` label."""
    cutoff = start_of_year(year)
    prior_date = F.when(F.col("date") < cutoff, F.col("date"))
    age_days = F.datediff(truncate_to_day(cutoff), truncate_to_day(prior_date))
    recency_days = F.min(age_days)
    features = {
        "idle": F.log1p(recency_days),
        "idle_years": F.least(recency_days / 365, F.lit(5.0)),
        "tenure": F.log1p(F.max(age_days)),
        "awards": F.log1p(F.count(prior_date)),
        **{
            f"last_{days}": F.log1p(F.count_if(age_days <= days))
            for days in _LOOKBACK_DAYS
        },
    }
    return F.struct(
        F.max(prior_date).alias("last_date"),
        F.bool_or(F.col("badge_year") == year).alias("returned"),
        *[value.alias(name) for name, value in features.items()],
    )


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if num_positives in (0, num_examples):
        # The training set is empty or single-class; fall back to the smoothed base rate.
        return test_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform
    regression = LogisticRegression(
        probabilityCol="outcomes",
        regParam=1e-3 + 1 / num_examples,
        maxIter=40,
        tol=1e-5,
    )
    model = regression.fit(
        assemble(train_df).withColumn("label", F.col("returned").cast("double"))
    )
    scored = model.transform(assemble(test_df))
    return scored.withColumn("probability", vector_to_array(F.col("outcomes"))[1])


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    label = F.col("returned").cast("double")
    metrics = predictions.agg(
        F.count("*").alias("users"),
        F.avg((F.col("probability") - label) ** 2).alias("squared_error"),
        F.var_pop(label).alias("baseline_squared_error"),
    )

    def compute_auc(score: Column) -> float:
        scored = predictions.select(score.cast("double"), label).toDF(
            "rawPrediction", "label"
        )
        return BinaryClassificationEvaluator(numBins=0).evaluate(scored)

    auc_values = [None, None]
    if metrics.first().baseline_squared_error:
        scores = [F.col("probability"), to_micros(F.col("last_date"))]
        auc_values = run_concurrently(
            predictions.sparkSession,
            [lambda s=score: compute_auc(s) for score in scores],
        )
    names = ("auc", "baseline_auc")
    return metrics.withColumns(
        {name: F.lit(auc).cast("double") for name, auc in zip(names, auc_values)}
    )
