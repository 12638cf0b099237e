"""Cluster directly or transitively linked records using connected components."""

import sys
from collections.abc import Sequence
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col, cols
from tableprep.operators.joins import lookup
from tableprep.sources.scratch import materialize, temporary_tables
from tableprep.sources.tables import ensure_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``.

    ``edges`` has two columns of the same type. In every iteration, each node takes its minimum
    neighbour as parent, shortcuts to its grandparent, and rewires its other edges to the parents
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The
    edge count never grows, and a path of length ``d`` takes about ``log d`` iterations. At
    convergence, each edge points directly from a node to the root of its component.
    """
    high, low = F.col("high"), F.col("low")
    high_parent = F.col("high_parent")
    low_parent = F.col("low_parent")

    def canonicalize_edges(
        pairs: DataFrame, endpoints: Sequence[Column], changed: Column
    ) -> DataFrame:
        edge = (F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low"))
        return pairs.groupBy(*edge).agg(F.bool_or(changed).alias("moved"))

    with temporary_tables(edges.sparkSession) as checkpoint:
        state = checkpoint(canonicalize_edges(edges, cols(edges.columns), F.lit(True)))
        while not state.filter("moved").isEmpty():
            edges = state.filter(high != low).drop("moved")
            parents = checkpoint(
                edges.groupBy("high").agg(F.min(low).alias("high_parent"))
            )
            joined = lookup(edges, parents, ["high"])
            joined = lookup(joined, parents.toDF("low", "low_parent"), ["low"])
            source = F.when(low == high_parent, high).otherwise(high_parent)
            changed = (low != high_parent) | low_parent.isNotNull()
            state = checkpoint(
                canonicalize_edges(
                    joined, [source, F.coalesce(low_parent, low)], changed
                )
            )
        roots = state.select(low, low).distinct()
        return materialize(
            state.select(high, low).union(roots).toDF("node", "component")
        )


def cluster_by_shared_values(
    df: DataFrame, node_col: str, join_keys: Sequence[str]
) -> DataFrame:
    """Return the connected components of nodes whose rows match on ``join_keys``.

    Each node is linked to the minimum node with the same key, which gives the same components as
    linking all pairs. Rows containing nulls are ignored, and isolated nodes are excluded.
    """
    node_keys = df.select(col(node_col).alias("_node"), *cols(join_keys)).dropna()
    groups = node_keys.groupBy(*cols(join_keys)).agg(
        F.min("_node").alias("_least"), F.max("_node").alias("_greatest")
    )
    with temporary_tables(df.sparkSession) as checkpoint:
        shared_keys = checkpoint(
            groups.filter(F.col("_least") != F.col("_greatest")).drop("_greatest")
        )
        edges = lookup(node_keys, shared_keys, join_keys, "inner").select(
            "_node", "_least"
        )
        return connected_components(edges)


def cluster_typos(texts: DataFrame, column: str) -> DataFrame:
    """Assign the same ``cluster`` ID to distinct strings connected by single-character edits.

    Two strings are one insertion, deletion or substitution apart exactly when they share a prefix
    and a suffix with at most one code point between. Hashes of these prefix-suffix pairs serve as
    blocking keys, which avoids pairwise comparison and keeps the work linear in string length.
    """
    # Materialize to make the generated IDs stable; they are cheaper to join on than strings.
    nodes = materialize(texts.withColumn("node", F.monotonically_increasing_id()))
    blocking_keys = F.arrow_udf(_compute_blocking_keys, "array<binary>")(col(column))
    with temporary_tables(texts.sparkSession) as checkpoint:
        node_keys = checkpoint(
            ensure_parallelism(nodes).select(
                "node", F.explode(blocking_keys).alias("frame")
            )
        )
        components = cluster_by_shared_values(node_keys, "node", ["frame"])
    return (
        nodes.join(components, "node")
        .drop("node")
        .withColumnRenamed("component", "cluster")
    )


def _compute_blocking_keys(texts: pa.Array) -> pa.Array:
    def hash_prefixes(text: str) -> list[bytes]:
        def update_digest(digest: bytes, character: str) -> bytes:
            return blake2b(digest + character.encode(), digest_size=12).digest()

        return list(accumulate(text, update_digest, initial=bytes(12)))

    def build_keys(text: str) -> list[bytes]:
        prefix_hashes = hash_prefixes(text)
        suffix_hashes = hash_prefixes(text[::-1])[::-1]
        split_keys = map(bytes.__add__, prefix_hashes, suffix_hashes)
        deletion_keys = map(bytes.__add__, prefix_hashes, suffix_hashes[1:])
        return [*split_keys, *deletion_keys]

    return pa.array(
        [build_keys(text) for text in texts.to_pylist()], pa.list_(pa.binary())
    )
