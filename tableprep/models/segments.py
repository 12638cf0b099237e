"""Segment users by the mix and number of their badges."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.badges.spec import has_user, medal_counts
from tableprep.operators.profiling import group_sizes
from tableprep.plans.report import Report, run_concurrently
from tableprep.sources.scratch import materialize, temporary_tables

_COUNT_COLUMNS = ["gold", "silver", "bronze", "tag_awards"]

Centroid = tuple[float, ...]


def segment_users(
    awards: DataFrame,
    k: int = 6,
    starts: int = 3,
    seed: int = 0,
    report_to: str | None = None,
) -> Report:
    """Cluster users by their log-transformed gold, silver, bronze and tag counts.

    k-means runs on distinct feature vectors weighted by user count, as there are far fewer of them
    than users. The lowest-cost model from ``starts`` initializations is used, and segments are
    numbered in ascending order of their centroid's summed log counts. ``users`` has each user's
    ``segment``; ``segments`` has each segment's size and feature means.
    """
    users = materialize(
        awards.filter(has_user())
        .groupBy("user_id")
        .agg(*medal_counts(), F.count_if("tag_based").alias("tag_awards"))
    )
    with temporary_tables(awards.sparkSession) as checkpoint:
        centroids = _fit_centroids(
            checkpoint(group_sizes(users, *_COUNT_COLUMNS)),
            k,
            range(seed, seed + starts),
        )
    segmented = users.withColumn("segment", _nearest_centroid(centroids)["segment"])
    segments = segmented.groupBy("segment").agg(
        F.count("*").alias("users"),
        *[F.avg(F.log1p(name)).alias(f"mean_log_{name}") for name in _COUNT_COLUMNS],
        *[F.avg(name).alias(f"mean_{name}") for name in _COUNT_COLUMNS],
    )
    return Report(Report(segments=segments).fetch().save(report_to), users=segmented)


def _feature_vector() -> Column:
    return F.array(*map(F.log1p, _COUNT_COLUMNS))


def _fit_centroids(points: DataFrame, k: int, seeds: range) -> list[Centroid]:
    sample = [tuple(point) for (point,) in points.select(_feature_vector()).take(k + 1)]
    if len(sample) <= k:
        return sorted(sample, key=_centroid_sort_key) or [(0.0,) * len(_COUNT_COLUMNS)]
    vectors = points.select(array_to_vector(_feature_vector()).alias("features"), "n")
    fit_tasks = [
        partial(KMeans(k=k, weightCol="n", maxIter=100, seed=s).fit, vectors)
        for s in seeds
    ]
    best_model = min(
        run_concurrently(points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [
        tuple(map(float, centroid)) for centroid in best_model.clusterCenters()
    ]

    # k-means can leave clusters empty. Reseed with the farthest point until none is empty.
    while True:
        nearest = _nearest_centroid(centroids)
        non_empty_segments, farthest = points.agg(
            F.collect_set(nearest["segment"]),
            F.max(
                F.struct(
                    nearest["distance"].alias("distance"),
                    _feature_vector().alias("point"),
                )
            ),
        ).first()
        centroids = [centroids[segment] for segment in sorted(non_empty_segments)]
        if len(centroids) == k:
            return sorted(centroids, key=_centroid_sort_key)
        centroids.append(tuple(farthest.point))


def _centroid_sort_key(centre: Centroid) -> tuple:
    return sum(centre), centre


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its index as ``segment``."""

    def squared_distance_sql(centre: Centroid) -> str:
        return " + ".join(
            f"pow(log1p({name}) - {coord!r}D, 2)"
            for name, coord in zip(_COUNT_COLUMNS, centre)
        )

    candidates = [
        f"named_struct('distance', {squared_distance_sql(centroid)}, 'segment', {segment})"
        for segment, centroid in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")
