"""Group owners with near-duplicate item sets using an exact Jaccard join and connected components.

Uses prefix filtering, with items ordered by ascending frequency. Two sufficiently similar sets
have their first common item near the start of both, so candidate pairs come only from the *buckets*
of their prefix items, where length and positional filters prune most of them (Xiao, Wang, Lin and
Yu, "Efficient similarity joins for near duplicate detection", 2008). The same applies to each
subsequent common item, which is used to split the oversized bucket of a frequent item. Identical
sets are deduplicated before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions import text
from tableprep.operators.clustering import connected_components
from tableprep.operators.joins import lookup, lookups
from tableprep.sources.scratch import Materializer, materialize, temporary_tables

_BUCKET_COLUMNS = ["parent", "token"]
_SET_COLUMNS = ["id", "size", "tokens", "bitmap"]
# A token packs its item's rounded log frequency above a serial number of this many bits.
_SERIAL_BITS = 55
_CROWDS_PER_SHARE = 16


def similar_groups(
    owner_items: DataFrame, threshold: Fraction = Fraction(7, 10), crowd: int = 512
) -> DataFrame:
    """Group owners that are transitively connected by Jaccard similarity of at least ``threshold``.

    ``owner_items`` must contain distinct, non-null ``owner`` and ``item`` pairs. Returns each
    ``owner`` in a group of two or more, with its set ``size``, the group's minimum owner as
    ``representative`` and the ``group_size``. Buckets with more than ``crowd`` sets are split,
    which does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with temporary_tables(owner_items.sparkSession) as checkpoint:
        join = _SimilarityJoin(threshold, crowd, checkpoint)
        members = checkpoint(join.sets_of(checkpoint(owner_items)))
        sets = members.groupBy("content", "size", "tokens")
        sets = checkpoint(
            sets.agg(F.min("owner").alias("id"), F.count("*").alias("owners"))
        )
        components = connected_components(reduce(DataFrame.union, join.links(sets)))

        linked = lookup(
            sets.drop("size", "tokens"), components.toDF("id", "component"), ["id"]
        )
        labelled = checkpoint(
            linked.withColumn("representative", F.coalesce("component", "id"))
        )
        groups = labelled.groupBy("representative").agg(
            F.sum("owners").alias("group_size")
        )
        labelled = lookup(
            labelled,
            checkpoint(groups.filter("group_size > 1")),
            ["representative"],
            "inner",
        )
        grouped = lookup(members, checkpoint(labelled), ["content"], "inner")
        return materialize(
            grouped.select("owner", "size", "representative", "group_size")
        )


@dataclass(frozen=True)
class _SimilarityJoin:
    threshold: Fraction
    crowd: int
    keep: Materializer

    def sets_of(self, owner_items: DataFrame) -> DataFrame:
        """Return each owner's ``tokens``, rarest first, with their ``size`` and a ``content`` key.

        Sets whose size rules out a match with any other set are pruned before collecting tokens.
        """
        size = F.col("size")
        by_size = Window.orderBy("size")
        sizes = owner_items.groupBy("owner").agg(F.count("*").alias("size"))
        # The unpartitioned window is safe: there are fewer than sqrt(2 * rows) distinct sizes.
        histogram = sizes.groupBy(size).agg(
            F.count("*").alias("n"), F.min("owner").alias("owner")
        )
        smaller = F.lag(size).over(by_size)
        larger = F.lead(size).over(by_size)
        has_peer = self._suffices(smaller, smaller + size) | self._suffices(
            size, size + larger
        )
        isolated = histogram.withColumn("has_peer", has_peer).filter(
            "n = 1 AND has_peer IS NOT TRUE"
        )

        frequency_bits = F.shiftleft(F.floor(4 * F.log2("count")), _SERIAL_BITS)
        token = (frequency_bits + F.monotonically_increasing_id()).alias("token")
        tokens = self.keep(owner_items.groupBy("item").count().select("item", token))
        rows = lookup(owner_items, tokens, ["item"]).join(
            F.broadcast(isolated), "owner", "left_anti"
        )
        sets = rows.groupBy("owner").agg(
            F.sort_array(F.collect_list("token")).alias("tokens")
        )
        content = text.text_dedup_key(F.col("tokens").cast("string"))
        return sets.withColumns(
            {"size": F.size("tokens").cast("bigint"), "content": content}
        )

    def links(self, sets: DataFrame) -> Iterator[DataFrame]:
        """Yield edge DataFrames with the same connected components as the full similarity graph."""

        def toggle_token_bit(bitmap: Column, token: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(token))
            return bitmap.bitwiseXOR(bit)

        bitmap = F.aggregate("tokens", F.lit(0).cast("bigint"), toggle_token_bit)
        to_split = sets.withColumns(
            {"bitmap": bitmap, "bucket": F.lit(0), "position": F.lit(-1)}
        )
        for depth in count(1):
            postings = self.keep(self._by_next_token(to_split, depth))
            buckets = postings.groupBy(*_BUCKET_COLUMNS).agg(
                F.count("*").alias("members"),
                F.min(F.struct("size", "id")).alias("smallest"),
            )
            hot_buckets = buckets.filter(F.col("members") > self.crowd)
            hot_buckets = self.keep(
                hot_buckets.withColumn("bucket", F.monotonically_increasing_id())
            )
            if hot_buckets.isEmpty():
                yield self._verified(
                    postings, postings, _BUCKET_COLUMNS, depth, "a.id < b.id"
                )
                return
            cold_postings, hot_postings = lookups(
                postings, hot_buckets, _BUCKET_COLUMNS, ["left_anti", "inner"]
            )
            yield self._verified(
                cold_postings, cold_postings, _BUCKET_COLUMNS, depth, "a.id < b.id"
            )
            # Link a set to the bucket's smallest if their shared tokens already meet the threshold.
            is_linked = self._suffices(
                F.lit(depth), F.col("size") + F.col("smallest.size")
            )
            yield hot_postings.filter(is_linked).select(
                F.col("smallest.id").alias("hub"), "id"
            )

            dense_buckets = self.keep(
                self._not_worth_splitting(hot_postings, hot_buckets, depth)
            )
            to_split, dense_postings = lookups(
                hot_postings, dense_buckets, ["bucket"], ["left_anti", "left_semi"]
            )
            if not dense_buckets.isEmpty():
                yield from self._links_in_dense_buckets(dense_postings, depth)

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator

    def _by_next_token(self, postings: DataFrame, depth: int) -> DataFrame:
        """Emit a posting for each token that could be the ``depth``-th shared with a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_unmatched = F.expr(f"size * {denominator - numerator} div {denominator}")
        first = F.col("position") + 1
        last = F.least(max_unmatched + depth, "size").cast("int") - 1
        positions = F.explode(F.when(first <= last, F.sequence(first, last))).alias(
            "next"
        )
        extended = postings.select(
            *_SET_COLUMNS, F.col("bucket").alias("parent"), positions
        )
        extended = extended.withColumnRenamed("next", "position")
        return extended.withColumn("token", F.get("tokens", "position"))

    def _not_worth_splitting(
        self, hot_postings: DataFrame, hot_buckets: DataFrame, depth: int
    ) -> DataFrame:
        """Return dense buckets, where splitting on another token would not halve the join cost."""
        sizes = (
            self._by_next_token(hot_postings, depth + 1)
            .groupBy(*_BUCKET_COLUMNS)
            .count()
        )
        cost = F.sum(F.col("count") * (F.col("count") + self.crowd / 16)).alias("work")
        split_costs = sizes.groupBy(F.col("parent").alias("bucket")).agg(cost)
        compared = hot_buckets.join(split_costs.hint("merge"), "bucket")
        return compared.filter(2 * F.col("work") > F.pow("members", 2)).select("bucket")

    def _links_in_dense_buckets(
        self, postings: DataFrame, depth: int
    ) -> Iterator[DataFrame]:
        """Link similar sets to a pivot per bucket, then compare the rest with all members in shards.

        This connects a large group of near duplicates in linear time.
        """
        pivot = F.min_by(F.struct("id", "size", "tokens"), F.xxhash64("id")).alias(
            "pivot"
        )
        with_pivot = lookup(
            postings, self.keep(postings.groupBy("bucket").agg(pivot)), ["bucket"]
        )
        overlap = F.size(F.array_intersect("tokens", "pivot.tokens"))
        matches_pivot = self._suffices(overlap, F.col("size") + F.col("pivot.size"))
        hub = F.when(matches_pivot, F.col("pivot.id")).alias("hub")
        members = self.keep(with_pivot.select(*_SET_COLUMNS, "bucket", "position", hub))
        yield members.select("hub", "id").dropna()

        unmatched = members.filter(F.col("hub").isNull())
        num_shards = F.ceil(F.count("*") / (_CROWDS_PER_SHARE * self.crowd)).alias(
            "shares"
        )
        unmatched_shards, all_shards = (
            self.keep(rows.groupBy("bucket").agg(num_shards).toDF("bucket", name))
            for rows, name in [(unmatched, "rows"), (members, "columns")]
        )

        def replicate_to_grid(
            sets: DataFrame, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            sets = lookup(
                lookup(sets, unmatched_shards, ["bucket"], "inner"),
                all_shards,
                ["bucket"],
            )
            sets = sets.withColumn(
                hash_axis, F.pmod(F.xxhash64("id"), F.col(f"{hash_axis}s"))
            )
            return sets.withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )

        sides = replicate_to_grid(unmatched, "row", "column"), replicate_to_grid(
            members, "column", "row"
        )
        dedup_condition = "a.id < b.id OR b.hub IS NOT NULL"
        yield self._verified(
            *sides, ["bucket", "row", "column"], depth, dedup_condition
        )

    def _verified(
        self,
        left: DataFrame,
        right: DataFrame,
        join_keys: Sequence[str],
        depth: int,
        wanted: str,
    ) -> DataFrame:
        """Join on ``join_keys`` and return the similar pairs that satisfy the ``wanted`` predicate.

        Cheap positional and bitmap bounds are checked before computing the exact overlap.
        """
        position_bound = F.expr(
            f"least(a.size - a.position, b.size - b.position) - 1 + {depth}"
        )
        bitmap_bound = F.expr(
            "(a.size + b.size - bit_count(a.bitmap ^ b.bitmap)) div 2"
        )
        size_sum = F.col("a.size") + F.col("b.size")
        is_candidate = self._suffices(F.least(position_bound, bitmap_bound), size_sum)
        overlap = F.size(F.array_intersect("a.tokens", "b.tokens"))
        pairs = left.alias("a").join(right.alias("b").hint("merge"), list(join_keys))
        similar = pairs.filter(
            F.expr(wanted) & is_candidate & self._suffices(overlap, size_sum)
        )
        return similar.select(F.col("a.id").alias("hub"), "b.id")
