"""Group tags into topics by how often the same users earn badges in them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.badges.affinity import get_user_badge_pairs
from tableprep.operators import communities
from tableprep.operators.clustering import connected_components
from tableprep.operators.joins import lookup
from tableprep.operators.ordering import top_n_per_group, with_exclusive_running_total
from tableprep.operators.pairs import symmetrize_pairs, pair_weights
from tableprep.plans.report import Report
from tableprep.sources.local import create_local_df
from tableprep.sources.scratch import Materializer, materialize, temporary_tables

# Fixed-point scale for edge weights, divisible by every integer up to 22. Integer weights keep sums
# independent of aggregation order and make ties exact.
_WEIGHT_SCALE = 232_792_560
_NUM_TOP_TAGS = 5


def find_topics(
    awards: DataFrame, tolerance: float = 0.001, report_to: str | None = None
) -> Report:
    """Assign every tag to a topic, naming each topic after its most popular tag.

    A user with ``k`` tags adds ``1 / (k - 1)`` to the edge weight of each pair of them. The baseline
    groups every tag with its highest-weight neighbour. The topics have at least the baseline's
    modularity, and no topic merge or single-tag move improves it by more than ``tolerance``.

    Optimization starts from singleton communities and restarts from the baseline if it scores lower.

    ``tags`` has each tag's holder count and topic, ``topics`` has topic sizes and top tags, and
    ``modularity`` has the final and baseline scores, which are null if the graph has no edges.
    """
    with temporary_tables(awards.sparkSession) as checkpoint:
        user_tags = checkpoint(
            get_user_badge_pairs(awards.filter("tag_based")).toDF("owner", "tag")
        )
        # Index tags in sorted order so that breaking ties by index matches breaking them by name.
        tags = checkpoint(user_tags.groupBy("tag").agg(F.count("*").alias("holders")))
        tags = checkpoint(
            with_exclusive_running_total(tags, ["tag"], F.lit(1), "number")
        )
        edges = checkpoint(
            _build_edges(lookup(user_tags, tags.drop("holders"), ["tag"]), checkpoint)
        )
        best_neighbour = F.min_by("other", F.struct(-F.col("weight"), "other"))
        strongest_edges = checkpoint(
            edges.groupBy("node").agg(best_neighbour.alias("partner"))
        )
        components = connected_components(strongest_edges).toDF("node", "group")
        graph = communities.Graph.of(edges, checkpoint)
        baseline = communities.score_grouping(graph, components)
        singletons = communities.score_grouping(
            graph, strongest_edges.withColumn("group", F.col("node"))
        )
        best = communities.optimize_grouping(singletons, tolerance)
        if best.modularity is not None and best.modularity < baseline.modularity:
            best = communities.optimize_grouping(baseline, tolerance)

        tags = tags.join(best.labels.toDF("number", "group"), "number", "left")
        tags = checkpoint(
            tags.select("tag", "holders", F.coalesce("group", "number").alias("group"))
        )
        order_by = [F.desc("holders"), F.col("tag")]
        top_tags = top_n_per_group(tags, ["group"], order_by, _NUM_TOP_TAGS)
        tag_names = F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"]
        topic_sizes = tags.groupBy("group").agg(F.count("*").alias("tags"))
        topics = (
            top_tags.groupBy("group")
            .agg(tag_names.alias("leading_tags"))
            .join(topic_sizes, "group")
        )
        topics = checkpoint(topics.withColumn("topic", F.col("leading_tags")[0]))
        tag_topics = materialize(
            lookup(tags, topics.select("group", "topic"), ["group"]).drop("group")
        )

        scores = [best.modularity, baseline.modularity]
        report = Report(
            modularity=create_local_df(
                awards.sparkSession, [scores], "topics double, baseline double"
            ),
            topics=topics.select("topic", "tags", "leading_tags"),
        ).save(report_to)
    return Report(report, tags=tag_topics)


def _build_edges(user_tags: DataFrame, keep: Materializer) -> DataFrame:
    """Build tag co-occurrence edges (``node``, ``other``, ``weight``) in both directions."""
    tags_per_user = keep(
        user_tags.groupBy("owner").agg(F.count("*").alias("size")).filter("size > 1")
    )
    weight = F.greatest(F.round(_WEIGHT_SCALE / (F.col("size") - 1)), F.lit(1)).cast(
        "bigint"
    )
    weighted = lookup(user_tags, tags_per_user, ["owner"], "inner").withColumn(
        "weight", weight
    )
    pairs = pair_weights(weighted, keep, squares=False)
    return symmetrize_pairs(pairs).withColumnRenamed("number", "node")
