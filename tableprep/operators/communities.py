"""Detect communities in a weighted graph by distributed modularity optimization.

Each iteration proposes a new grouping and accepts it if modularity improves. Bulk proposals move
every node, or merge every group, at once, as in parallel variants of the Louvain method (Lu,
Halappanavar and Kalyanaraman, "Parallel heuristics for scalable community detection", 2015). Such
steps can conflict, so a disjoint proposal takes only steps that share no group, whose gains are
exactly additive.

Merges are evaluated on the contracted graph, which has one node per group, so they do not scan the
original edges. An iteration is a few joins and aggregations over materialized tables. Only its
score is collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.joins import fits_broadcast, lookup
from tableprep.sources.scratch import Materializer


@dataclass(frozen=True)
class Graph:
    """A weighted undirected graph.

    ``links`` is a materialized edge list with numeric ``node`` and ``other`` IDs and a ``weight``.
    Each edge is stored in both directions.
    """

    links: DataFrame
    keep: Materializer
    has_few_nodes: bool

    @classmethod
    def of(cls, edges: DataFrame, keep: Materializer) -> "Graph":
        """Build a graph from ``edges``, which must have no self-loops.

        Whether per-node tables can be broadcast is checked once, for all later joins.
        """
        widest_node_table = edges.groupBy("node").agg(
            F.col("node").alias("group"), F.sum("weight")
        )
        return cls(edges, keep, fits_broadcast(widest_node_table))

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``lookup_df`` (at most one row per node), avoiding skew from hubs or large groups."""
        if self.has_few_nodes:
            return df.join(F.broadcast(lookup_df), on, how)
        return lookup(df, self.keep(lookup_df), [on], how)


@dataclass(frozen=True)
class Grouping:
    """The ``group`` of each non-isolated ``node``, with the aggregates used to compute gains.

    ``towards`` has the ``weight`` from each ``node`` of a ``source`` group to each ``target``
    group. ``totals`` has each ``group``'s ``total`` weight. ``modularity`` is None without edges.
    """

    graph: Graph
    labels: DataFrame
    towards: DataFrame
    totals: DataFrame
    all_weight: float
    modularity: float | None


Proposal = Callable[[Grouping], DataFrame]


def score_grouping(graph: Graph, labels: DataFrame) -> Grouping:
    """Compute the modularity of ``labels``, which map each ``node`` to a ``group`` (a node ID)."""
    labels = graph.keep(labels.select("node", "group"))
    weight = F.col("weight")
    node_weights = graph.attach(graph.links, labels.toDF("other", "target"), "other")
    node_weights = graph.attach(node_weights, labels.toDF("node", "source"), "node")
    node_weights = node_weights.groupBy("node", "source", "target").agg(
        F.sum(weight).alias("weight")
    )
    node_weights = graph.keep(node_weights)
    totals = node_weights.groupBy(F.col("source").alias("group")).agg(
        F.sum(weight).alias("total"), F.sum(_intra_group_weight(weight)).alias("inside")
    )
    sums = F.sum("total"), F.sum("inside"), F.sum(F.col("total") ** 2)
    total_weight, intra_weight, sum_squares = totals.agg(*sums).first()
    modularity = (
        intra_weight / total_weight - sum_squares / total_weight**2
        if total_weight
        else None
    )
    return Grouping(
        graph,
        labels,
        node_weights,
        totals.drop("inside"),
        total_weight or 0.0,
        modularity,
    )


def optimize_grouping(grouping: Grouping, tolerance: float) -> Grouping:
    """Iterate until no node move or group merge improves modularity by more than ``tolerance``.

    Every accepted iteration gains at least ``tolerance / 2``, which bounds the iteration count for
    a graph of any size. Ties go to the lowest ID, so the result does not depend on partitioning.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    while grouping.modularity is not None:
        bulk_result = _merge_communities(
            _iterate_until_converged(_propose_moves, grouping, tolerance), tolerance
        )
        grouping = _iterate_until_converged(
            _propose_disjoint_steps, bulk_result, tolerance
        )
        # The disjoint steps include the best single step, so rejecting them means convergence.
        if grouping is bulk_result:
            break
    return grouping


def _iterate_until_converged(
    propose: Proposal, grouping: Grouping, tolerance: float
) -> Grouping:
    """Apply ``propose`` repeatedly while modularity improves by more than ``tolerance / 2``."""
    while True:
        candidate = score_grouping(grouping.graph, propose(grouping))
        if candidate.modularity <= grouping.modularity + tolerance / 2:
            return grouping
        grouping = candidate


def _merge_communities(grouping: Grouping, tolerance: float) -> Grouping:
    """Merge groups on the contracted graph.

    Intra-group edges become self-loops, so contraction preserves modularity.
    """
    graph = grouping.graph
    group_edges = grouping.graph.keep(_sum_weights_between_groups(grouping))
    totals = group_edges.groupBy(F.col("source").alias("group")).agg(
        F.sum("weight").alias("total")
    )
    contracted = replace(
        grouping,
        graph=replace(graph, links=group_edges.toDF("node", "other", "weight")),
        labels=totals.select(F.col("group").alias("node"), "group"),
        towards=group_edges.withColumn("node", F.col("source")),
        totals=totals,
    )
    merged = _iterate_until_converged(_propose_merges, contracted, tolerance)
    if merged is contracted:
        return grouping
    group_mapping = merged.labels.toDF("group", "target")
    return score_grouping(
        graph, _update_labels(graph, grouping.labels, group_mapping, "group")
    )


def _propose_moves(grouping: Grouping) -> DataFrame:
    """Propose each node's best move. Singletons only join higher-ranked groups, to avoid swaps."""
    allowed_moves = _candidate_moves(grouping).filter(
        (F.col("degree") < F.col("source_total")) | _target_ranks_higher()
    )
    return _update_labels(
        grouping.graph,
        grouping.labels,
        _select_best_target(allowed_moves, "node"),
        "node",
    )


def _propose_merges(grouping: Grouping) -> DataFrame:
    best_merges = _select_best_target(
        _candidate_merges(grouping), "source"
    ).withColumnRenamed("source", "group")
    return _update_labels(grouping.graph, grouping.labels, best_merges, "group")


def _propose_disjoint_steps(grouping: Grouping) -> DataFrame:
    """Propose each move or merge that is best for both of its groups, including the global best."""
    graph = grouping.graph
    steps = _candidate_moves(grouping).unionByName(
        _candidate_merges(grouping), allowMissingColumns=True
    )
    step = F.struct((-F.col("gain")).alias("loss"), "source", "target", "node")
    endpoints = steps.select(
        F.explode(F.array("source", "target")).alias("end"), step.alias("step")
    )
    best_per_group = endpoints.groupBy("end").agg(F.min("step").alias("step"))
    mutual_best = graph.keep(
        best_per_group.groupBy("step").count().filter("count = 2").select("step.*")
    )
    merges = mutual_best.filter(F.col("node").isNull()).withColumnRenamed(
        "source", "group"
    )
    merged_labels = _update_labels(graph, grouping.labels, merges, "group")
    return _update_labels(
        graph, merged_labels, mutual_best.dropna(subset="node"), "node"
    )


def _candidate_moves(grouping: Grouping) -> DataFrame:
    """Return the single-node moves with positive modularity gain.

    Only adjacent groups are considered, as a non-adjacent group cannot outscore all of them.
    """
    weight, degree = F.col("weight"), F.col("degree")
    node_degrees = grouping.towards.groupBy("node").agg(
        F.sum(weight).alias("degree"), F.sum(_intra_group_weight(weight)).alias("own")
    )
    outgoing = grouping.graph.attach(
        grouping.towards.filter("source != target"), node_degrees, "node"
    )
    moves = _with_totals(outgoing, grouping)
    degree_penalty = degree * (F.col("target_total") - F.col("source_total") + degree)
    return _filter_positive_gain(
        moves, weight - F.col("own") - degree_penalty / grouping.all_weight
    )


def _candidate_merges(grouping: Grouping) -> DataFrame:
    """Return each merge with positive gain once, from the lower- to the higher-weight group."""
    merges = _with_totals(
        _sum_weights_between_groups(grouping).filter("source != target"), grouping
    )
    expected = F.col("source_total") * F.col("target_total") / grouping.all_weight
    return _filter_positive_gain(
        merges.filter(_target_ranks_higher()), F.col("weight") - expected
    )


def _sum_weights_between_groups(grouping: Grouping) -> DataFrame:
    return grouping.towards.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def _filter_positive_gain(steps: DataFrame, gain: Column) -> DataFrame:
    return steps.withColumn("gain", gain).filter("gain > 0")


def _with_totals(steps: DataFrame, grouping: Grouping) -> DataFrame:
    for endpoint in ("source", "target"):
        steps = grouping.graph.attach(
            steps, grouping.totals.toDF(endpoint, f"{endpoint}_total"), endpoint
        )
    return steps


def _target_ranks_higher() -> Column:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.col(f"{endpoint}_total").alias("total"), F.col(endpoint).alias("name")
        )

    return sort_key("source") < sort_key("target")


def _intra_group_weight(weight: Column) -> Column:
    return F.when(F.col("source") == F.col("target"), weight).otherwise(0)


def _select_best_target(steps: DataFrame, by: str) -> DataFrame:
    target = F.min_by("target", F.struct(-F.col("gain"), "target"))
    return steps.groupBy(by).agg(target.alias("target"))


def _update_labels(
    graph: Graph, labels: DataFrame, steps: DataFrame, on: str
) -> DataFrame:
    joined = graph.attach(labels, steps.select(on, "target"), on, "left")
    return joined.select("node", F.coalesce("target", "group").alias("group"))
