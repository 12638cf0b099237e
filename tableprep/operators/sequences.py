"""Frequent sequential pattern mining, with gaps allowed between items.

Patterns grow one item at a time by prefix projection (Pei et al., "PrefixSpan", 2001). A pattern's
*projection* has one row per supporting owner, with the earliest time they completed it. Any later
event of that owner extends the pattern. Patterns and projections are not collected to the driver.

Projections far outnumber events, so for short histories they exist only inside tasks (see
:mod:`~tableprep.operators.histories`). Only those of long histories are materialized and joined.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.operators.histories import count_extensions, partition_into_blocks
from tableprep.operators.joins import lookup, lookups
from tableprep.operators.ordering import with_range_id
from tableprep.sources.scratch import Materializer, materialize, temporary_tables

_POSITION_KEY = ["owner", "stretch"]
_NEXT_EVENT_CONDITION = "completed < time AND (since IS NULL OR since <= completed)"
_LONGEST_UNCUT = 5000
_EVENTS_PER_BLOCK = 50_000


def frequent_sequences(
    events: DataFrame, min_support: int, max_length: int | None = None
) -> DataFrame:
    """Find sequences of ``items`` whose support count, ``followers``, is at least ``min_support``.

    ``events`` is a materialized table of ``owner``, ``item`` and ``time``, without nulls. An owner
    supports a pattern if they have its items at strictly increasing times; items may repeat.
    Patterns can be any length unless ``max_length`` is set. Long histories are split into time
    ranges, so even the longest is counted in full without overloading a task.
    """
    with temporary_tables(events.sparkSession) as keep:
        item_support = events.groupBy("item").agg(
            F.count_distinct("owner").alias("followers")
        )
        is_frequent = F.col("followers") >= min_support
        items = item_support.filter(is_frequent)
        items = keep(items.withColumn("number", F.monotonically_increasing_id()))
        item_ids = items.select("item", "number")
        encoded_events = keep(lookup(events, item_ids, ["item"], "inner").drop("item"))
        history_sizes = encoded_events.groupBy("owner").count()
        skewed_owners = keep(
            history_sizes.filter(F.col("count") > _LONGEST_UNCUT).select("owner")
        )
        long_histories, short_histories = lookups(
            encoded_events, skewed_owners, ["owner"], ["left_semi", "left_anti"]
        )
        num_blocks = encoded_events.count() // _EVENTS_PER_BLOCK + 1
        history_blocks = keep(partition_into_blocks(short_histories, num_blocks))
        next_events = (
            None
            if skewed_owners.isEmpty()
            else keep(_index_next_events(keep(long_histories), keep))
        )

        projection_columns = [
            "owner",
            F.col("target").alias("stretch"),
            F.col("time").alias("completed"),
        ]
        if next_events is not None:
            first_occurrences = next_events.filter("since IS NULL AND stretch = target")
            projections = first_occurrences.select(
                F.col("number").alias("prefix"), *projection_columns
            )
        singleton_columns = {
            "prefix": F.lit(None).cast("bigint"),
            "pattern": F.array("number"),
        }
        pattern_dfs = [
            items.withColumns({**singleton_columns, "list": F.col("number")}).drop(
                "item"
            )
        ]
        for length in count(1) if max_length is None else range(1, max_length):
            known_patterns = reduce(DataFrame.unionByName, pattern_dfs).withColumn(
                "length", F.size("pattern")
            )
            partial_counts = count_extensions(
                history_blocks, num_blocks, known_patterns, length
            )
            if next_events is not None:
                extensions = (
                    keep(projections)
                    .join(next_events, _POSITION_KEY)
                    .filter(_NEXT_EVENT_CONDITION)
                )
                partial_counts = partial_counts.union(
                    extensions.select("prefix", "number", F.lit(1))
                )
            support_counts = partial_counts.groupBy("prefix", "number").agg(
                F.sum("followers").alias("followers")
            )
            new_patterns = keep(
                _build_patterns(support_counts.filter(is_frequent), pattern_dfs[-1])
            )
            if new_patterns.isEmpty():
                break
            pattern_dfs.append(new_patterns)
            if next_events is not None:
                pattern_ids = new_patterns.select("prefix", "number", "list")
                frequent_extensions = lookup(
                    extensions, pattern_ids, ["prefix", "number"], "inner"
                )
                projections = frequent_extensions.select(
                    F.col("list").alias("prefix"), *projection_columns
                )

        pattern_items = reduce(DataFrame.unionByName, pattern_dfs).select(
            "pattern", "followers"
        )
        pattern_items = pattern_items.select("*", F.posexplode("pattern"))
        decoded_items = lookup(
            pattern_items.withColumnRenamed("col", "number"), item_ids, ["number"]
        )
        ordered_items = F.sort_array(F.collect_list(F.struct("pos", "item")))[
            "item"
        ].alias("items")
        sequences = decoded_items.groupBy("pattern", "followers").agg(ordered_items)
        return materialize(sequences.select("items", "followers"))


def _build_patterns(extensions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Append item ``number`` to each ``prefix`` to form a ``pattern`` with a unique ``list`` ID."""
    patterns = extensions.join(
        prefixes.select(F.col("list").alias("prefix"), "pattern"), "prefix"
    )
    patterns = patterns.withColumn(
        "pattern", F.array_append("pattern", F.col("number"))
    )
    return patterns.withColumn("list", F.monotonically_increasing_id())


def _index_next_events(events: DataFrame, keep: Materializer) -> DataFrame:
    """Replicate each event to every range (``stretch``) where it can be its item's next occurrence.

    An event is the next occurrence for a prefix completed before its ``time`` and at or after
    ``since``, the item's previous time, if any. ``target`` is the range containing the event itself.
    """
    ranged_df = with_range_id(events, ["owner", "time"], "stretch")
    range_window = Window.partitionBy(*_POSITION_KEY, "number").orderBy("time")
    ranged_df = keep(ranged_df.withColumn("since", F.lag("time").over(range_window)))
    spans = ranged_df.groupBy("owner", "number", F.col("stretch").alias("target")).agg(
        F.min("time").alias("time"), F.max("time").alias("last")
    )
    item_window = Window.partitionBy("owner", "number").orderBy("target")
    start_range = F.coalesce(
        F.lag("target").over(item_window),
        F.min("target").over(Window.partitionBy("owner")),
    )
    spans = spans.withColumns(
        {"since": F.lag("last").over(item_window), "origin": start_range}
    )
    replicated_events = spans.withColumn(
        "stretch", F.explode(F.sequence("origin", "target"))
    )
    repeat_events = ranged_df.filter("since < time").withColumn(
        "target", F.col("stretch")
    )
    return repeat_events.unionByName(replicated_events.drop("last", "origin"))
