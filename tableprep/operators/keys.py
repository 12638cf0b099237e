"""Detect, profile and deduplicate rows with duplicate keys.

Deduplication uses aggregation, so a heavily skewed key is partially aggregated in each task
before the shuffle. Detection shuffles only the key column, so the many rows with a unique key
need no further processing.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableprep.functions import text
from tableprep.functions.columns import (
    explode_rows,
    col,
    cols,
    concat_flag_names,
    row_hash,
    total,
)
from tableprep.functions.times import truncate_to_day, to_micros
from tableprep.operators.joins import lookup, lookups
from tableprep.operators.ordering import gaps, with_next
from tableprep.operators.profiling import group_sizes
from tableprep.sources.local import create_local_df
from tableprep.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their row count ``n``. Null is treated as a key value."""
    key_counts = group_sizes(df, *keys)
    return key_counts.filter(col(key_counts.columns[-1]) > 1)


def count_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct keys that have duplicates, rather than the surplus rows."""
    return find_duplicate_keys(df, *keys).agg(F.count("*").alias("duplicate_keys"))


def split_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a duplicate non-null key and all remaining rows."""
    duplicate_keys = find_duplicate_keys(df.filter(col(key).isNotNull()), key).select(
        col(key)
    )
    duplicate_keys = materialize(duplicate_keys)
    duplicates_df, remaining_df = lookups(
        df, duplicate_keys, [key], ["left_semi", "left_anti"]
    )
    return duplicates_df.select(*cols(df.columns)), remaining_df.select(
        *cols(df.columns)
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Report ``n`` rows, distinct ``versions`` and ``differing_columns`` per duplicate non-null key."""
    value_columns = [name for name in df.columns if name != key]
    values = [
        _hash_long_text(df, name).alias(f"value_{i}")
        for i, name in enumerate(value_columns)
    ]
    duplicates_df, _ = split_duplicates(df, key)
    versions = duplicates_df.groupBy(col(key).alias("key"), *values).count()

    def differs(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    differing_columns = concat_flag_names(
        {name: differs(f"value_{i}") for i, name in enumerate(value_columns)}
    )
    return versions.groupBy("key").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("versions"),
        differing_columns.alias("differing_columns"),
    )


def candidate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each non-empty subset of ``columns`` as a candidate key, counting duplicates and nulls.

    Only duplicate combinations need grouping, and a row can be a duplicate on a subset only if it
    is a duplicate on each of its columns. Subsets with a high-cardinality column are therefore
    grouped over the few rows duplicated on that column. Only the other subsets use all rows.
    """
    aliases = [f"value_{position}" for position in range(len(columns))]
    values_df = df.select(
        *[
            _hash_long_text(df, name).alias(alias)
            for name, alias in zip(columns, aliases)
        ]
    )
    alias_to_name = dict(zip(aliases, columns))
    subsets = [
        s for size in range(1, len(aliases) + 1) for s in combinations(aliases, size)
    ]
    total_rows, *stats = values_df.agg(
        F.count("*"),
        *[F.approx_count_distinct(row_hash([F.col(alias)])) for alias in aliases],
        *[F.count_if(reduce(or_, map(F.isnull, subset))) for subset in subsets],
    ).first()
    cardinality = dict(zip(aliases, stats))
    null_counts = stats[len(aliases) :]

    subsets_by_filter: dict[str | None, list[tuple[str, ...]]] = {}
    for subset in subsets:
        most_selective = max(subset, key=cardinality.get)
        subsets_by_filter.setdefault(
            most_selective if 2 * cardinality[most_selective] > total_rows else None, []
        ).append(subset)

    def find_duplicate_groups(filter_column: str | None) -> DataFrame:
        candidates_df = values_df
        group_columns = sorted(set().union(*subsets_by_filter[filter_column]))
        if filter_column:
            hashed_df = values_df.withColumn("hash", row_hash([F.col(filter_column)]))
            duplicate_hashes = (
                group_sizes(hashed_df, "hash").filter("n > 1").select("hash")
            )
            candidates_df = lookup(
                hashed_df, materialize(duplicate_hashes), ["hash"], "left_semi"
            )
        label = concat_flag_names(
            {
                alias_to_name[alias]: F.grouping(alias) == 0
                for alias in aliases
                if alias in group_columns
            }
        )
        groups = candidates_df.groupingSets(
            [list(subset) for subset in subsets_by_filter[filter_column]],
            *group_columns,
        )
        group_counts = groups.agg(label.alias("key_columns"), F.count("*").alias("n"))
        return group_counts.filter("n > 1").select("key_columns", "n")

    labels = [",".join(map(alias_to_name.get, subset)) for subset in subsets]
    null_counts_df = create_local_df(
        df.sparkSession, zip(labels, null_counts), "key_columns string, nulls bigint"
    )
    duplicate_groups = reduce(
        DataFrame.union, map(find_duplicate_groups, subsets_by_filter)
    )
    surplus_rows = total(F.col("n") - 1)
    return (
        duplicate_groups.unionByName(null_counts_df, allowMissingColumns=True)
        .groupBy("key_columns")
        .agg(
            (total_rows - surplus_rows).alias("distinct_keys"),
            F.count("n").alias("duplicate_keys"),
            surplus_rows.alias("surplus_rows"),
            total("nulls").alias("null_rows"),
        )
        .withColumn("is_key", (F.col("surplus_rows") == 0) & (F.col("null_rows") == 0))
    )


def find_key_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return the missing integer ranges between the minimum and maximum key, with their lengths."""
    distinct_keys = materialize(
        df.select(col(key).cast("bigint").alias("key")).dropna().distinct()
    )
    length = F.col("last_missing").cast("decimal(20,0)") - F.col("first_missing") + 1
    return gaps(distinct_keys, "key").withColumn(
        "missing", length.cast("decimal(20,0)")
    )


def find_out_of_order_keys(
    df: DataFrame, key: str, time: str, days: int = 7
) -> DataFrame:
    """Return the (``key``, ``time``) pairs that violate the rule that keys increase with time.

    Pairs are ordered by key, then time. A pair is ``backdated`` if it is more than ``days`` before
    both neighbours, and ``postdated`` if it is more than ``days`` after both. Comparing neighbours
    treats high- and low-volume periods alike and keeps an outlier from affecting later rows.
    """
    pairs = df.select(col(key).alias("key"), col(time).alias("time")).dropna()
    adjacent_df = with_next(
        materialize(group_sizes(pairs, "key", "time")), ["key", "time"]
    )
    current_time = F.col("time")
    next_time = F.col("next.time")
    time_jumps = adjacent_df.filter(
        F.abs(F.datediff(truncate_to_day(next_time), truncate_to_day(current_time)))
        > days
    )

    def build_endpoint(key: str, time: Column, **fields: Column) -> dict:
        return {
            "key": F.col(key),
            "time": time,
            **dict.fromkeys(["n", "before", "after"]),
            **fields,
        }

    endpoints = [
        build_endpoint("key", current_time, n=F.col("n"), after=next_time),
        build_endpoint("next.key", next_time, before=current_time),
    ]
    candidates_df = (
        time_jumps.select(explode_rows(endpoints))
        .groupBy("key", "time")
        .agg(*[F.max(name).alias(name) for name in ("n", "before", "after")])
    )
    before, after = F.col("before"), F.col("after")
    kind = F.when((current_time < before) & (current_time < after), "backdated")
    kind = kind.when((current_time > before) & (current_time > after), "postdated")
    return candidates_df.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def find_content_duplicates(df: DataFrame, key: str, content: str) -> DataFrame:
    """Return the rows whose ``content`` exactly matches that of a row with a lower ``key``.

    ``original`` is the lowest key with that content, and ``copies`` counts all rows that have it.
    Content is hashed first, so only digests are shuffled.
    """
    digests = df.select(
        col(key),
        F.sha2(col(content), 256).alias("_digest"),
        F.octet_length(col(content)).cast("bigint").alias("bytes"),
    )
    digests = materialize(digests.dropna())
    groups = digests.groupBy("_digest").agg(
        F.min(col(key)).alias("original"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.filter(F.col("copies") > 1))
    duplicates_df = lookup(digests, duplicate_groups, ["_digest"], "inner").filter(
        col(key) != F.col("original")
    )
    return duplicates_df.select(col(key), "original", "copies", "bytes")


def keep_most_complete(
    df: DataFrame, key: str, time: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to the most complete row per key, adding the key's row count as ``copies``.

    The row with the fewest nulls in ``columns`` is kept. Ties are broken by the latest ``time``,
    then by the lowest value of each column in turn, always with nulls last, so input order does
    not matter. Rows with a null key are never deduplicated.
    """
    null_count = sum(column.isNull().cast("int") for column in cols(columns))
    tiebreakers = [
        -to_micros(col(time)),
        *cols(name for name in columns if name != time),
    ]
    sort_key = F.struct(
        null_count, *[part for value in tiebreakers for part in (value.isNull(), value)]
    )
    duplicates_df, remaining_df = split_duplicates(df, key)
    deduplicated_df = duplicates_df.groupBy(col(key)).agg(
        F.min_by(F.struct(*cols(df.columns)), sort_key).alias("_survivor"),
        F.count("*").alias("copies"),
    )
    passthrough_df = remaining_df.withColumn("copies", F.lit(1))
    return deduplicated_df.select("_survivor.*", "copies").unionByName(passthrough_df)


def keep_latest(df: DataFrame, key: str, version: str, *totals: Column) -> DataFrame:
    """Deduplicate to the row with the highest ``version`` per key. Null versions sort lowest.

    ``totals`` are aggregates over all rows of the key, appended to the retained row.
    """
    latest = F.max_by(F.struct(*cols(df.columns)), F.struct(col(version))).alias(
        "_latest"
    )
    aggregated_df = df.groupBy(col(key).alias("_key")).agg(latest, *totals)
    total_names = aggregated_df.columns[2:]
    latest_columns = [
        F.col("_latest")[name].alias(name)
        for name in df.columns
        if name not in total_names
    ]
    return aggregated_df.select(*latest_columns, *cols(total_names))


def _hash_long_text(df: DataFrame, name: str) -> Column:
    """Return the column with long strings replaced by a digest that is cheaper to shuffle."""
    is_text = isinstance(df.select(col(name)).schema[0].dataType, StringType)
    return text.text_dedup_key(col(name)) if is_text else col(name)
