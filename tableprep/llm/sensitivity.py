"""Measure fingerprint sensitivity to edits, using an unrelated document as the baseline."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.frames import (
    MIN_LONG,
    array_literal,
    find_range_index,
    text_or_empty,
)
from tableprep.llm.order_minhash import fingerprint_similarity, with_fingerprints

_RANGES_PER_PARTITION = 16


def compute_edit_sensitivity(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute each document's fingerprint similarity to its edited text and to the next document.

    ``edit_fn`` receives the text and the next document's text, in descending ``doc_id`` order. The
    order wraps around from the smallest id to the largest. A null id is treated as the smallest,
    and ties are broken by text.
    """
    docs = _assign_overlapping_ranges(docs)
    window = Window.partitionBy("range").orderBy(F.desc("borrowed"), "place", "text")
    text, n_chars = F.col("text"), F.length("text")
    edited = edit_fn(text, F.lag(text).over(window))
    docs = with_fingerprints(docs.withColumn("edited", edited))
    docs = docs.withColumn("next_fingerprint", F.lag("fingerprint").over(window))
    docs = with_fingerprints(
        docs.filter("NOT borrowed"), "edited", "edited_fingerprint"
    )
    fingerprint = F.col("fingerprint")
    return docs.select(
        "doc_id",
        n_chars.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint,
        "edited_fingerprint",
        fingerprint_similarity(fingerprint, F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        fingerprint_similarity(fingerprint, F.col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def _assign_overlapping_ranges(docs: DataFrame) -> DataFrame:
    """Assign documents to id ranges, copying each range's last document into the next range.

    With this overlap the texts need only one shuffle, and each window partition is a single range.
    """
    sort_key = F.coalesce(F.col("doc_id"), F.lit(MIN_LONG))
    docs = docs.select(
        "doc_id", text_or_empty("text").alias("text"), sort_key.alias("place")
    )
    num_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fractions = F.expr(
        f"array({', '.join(f'{step / num_ranges}D' for step in range(1, num_ranges))})"
    )
    (quantiles,) = docs.agg(
        F.percentile_approx("place", fractions, 10 * num_ranges)
    ).first()
    # Quantiles are computed as doubles and can lose precision, so snap each to an existing id.
    approx_range_index = find_range_index(
        F.col("place"), sorted(set(quantiles or [])), "bigint"
    )
    ends = sorted(
        end for _, end in docs.groupBy(approx_range_index).agg(F.max("place")).collect()
    )
    starts = [end + 1 for end in ends[:-1]]
    range_index = find_range_index(F.col("place"), starts, "bigint")
    primary = F.struct(range_index.alias("range"), F.lit(False).alias("borrowed"))
    next_range_index = (range_index + 1) % max(len(ends), 1)
    overlap = F.struct(next_range_index.alias("range"), F.lit(True).alias("borrowed"))
    is_end = F.get(array_literal(ends, "bigint"), range_index) == F.col("place")
    return docs.select(
        "*",
        F.inline(F.when(is_end, F.array(primary, overlap)).otherwise(F.array(primary))),
    )
