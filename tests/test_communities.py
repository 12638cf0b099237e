from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tableprep.operators import communities
from tableprep.sources.scratch import materialize
from tests.support import collect_rows, table

EDGES_SCHEMA = "node bigint, other bigint, weight double"


def build_graph(spark, edges: list[tuple]) -> communities.Graph:
    symmetric_edges = [*edges, *[(b, a, weight) for a, b, weight in edges]]
    return communities.Graph.of(
        materialize(table(spark, symmetric_edges, EDGES_SCHEMA)), materialize
    )


def test_graph_contraction_merges_locally_optimal_communities(spark):
    """Start from twelve strongly tied pairs, each linked to one other too weakly for any single-node move."""
    edges = [
        (offset + a, offset + b, 10.0 if a // 2 == b // 2 else 2.0)
        for offset in range(0, 24, 4)
        for a, b in combinations(range(4), 2)
    ]
    initial_labels = spark.range(24).selectExpr("id AS node", "id - id % 2 AS group")
    result = communities.optimize_grouping(
        communities.score_grouping(build_graph(spark, edges), initial_labels), 0.001
    )

    groups = dict(collect_rows(result.labels))
    assert all(
        (groups[a] == groups[b]) == (a // 4 == b // 4)
        for a, b in combinations(groups, 2)
    )
    assert result.modularity == pytest.approx(1 - 1 / 6)


@pytest.mark.usefixtures("no_broadcasts")
def test_detects_communities_when_graph_is_too_large_to_broadcast(spark):
    triangles = [(a, b, 1.0) for a, b in combinations(range(6), 2) if a // 3 == b // 3]
    graph = build_graph(spark, [*triangles, (2, 3, 1.0)])
    initial_labels = table(
        spark, enumerate([0, 0, 3, 3, 3, 3]), "node bigint, group bigint"
    )
    result = communities.optimize_grouping(
        communities.score_grouping(graph, initial_labels), 0.001
    )

    assert not graph.has_few_nodes
    assert dict(collect_rows(result.labels)) == dict(enumerate([0, 0, 0, 3, 3, 3]))
    assert result.modularity == pytest.approx(6 / 7 - 1 / 2)


@pytest.mark.usefixtures("no_broadcasts")
def test_hub_edges_stay_distributed_across_partitions(spark):
    spokes = spark.range(1, 20_000, numPartitions=4).select(
        "id", F.lit(0).cast("long"), F.lit(1.0)
    )
    spokes = spokes.toDF("node", "other", "weight")
    edges = spokes.union(spokes.select("other", "node", "weight"))
    labels = spark.range(20_000).selectExpr("id AS other", "id AS target")

    joined = communities.Graph.of(edges, materialize).attach(edges, labels, "other")
    partition_ids = [
        partition_id
        for other, partition_id in collect_rows(joined, "other", F.spark_partition_id())
        if other == 0
    ]
    assert len(partition_ids) == 19_999 and len(set(partition_ids)) == 4
