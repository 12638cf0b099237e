"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its share of the budget divided by its size. Each document's copy
count is drawn from a Poisson distribution with that mean. This both downsamples large sources and
upsamples small ones, and handles each document independently. Only built-in functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col, row_hash
from tableprep.llm.frames import (
    let,
    text_or_empty,
    deterministic_uniform,
    unwrap_row,
    wrap_row,
)
from tableprep.operators.joins import lookup
from tableprep.sources.scratch import materialize

# Beyond this many standard deviations, the tail probability is below the uniform sample's resolution.
_POISSON_TAIL_CUTOFF = 10
_COPIES_PER_BLOCK = 1000


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 1.0,
    budget: int | None = None,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute ``documents``, ``size``, target ``share`` and repetition ``rate`` for each ``source``.

    A document's size is its character count plus one for the end of the document, so empty texts
    have a nonzero size. ``weights`` are normalized over the sources present, and unlisted sources
    get weight 0. Without ``weights``, shares are proportional to ``size ** (1 / temperature)``.
    ``budget`` is the target size of the mix and defaults to the size of ``docs``. Null is treated
    as a source of its own.
    """
    if (
        temperature <= 0
        or min((weights or {}).values(), default=0) < 0
        or (budget or 0) < 0
    ):
        raise ValueError(
            "the temperature must be positive, and weights and budget not negative"
        )
    source_col, size = F.col("source"), F.col("size")
    sizes_df = docs.groupBy(col(source).cast("string").alias("source")).agg(
        F.count("*").alias("documents"),
        F.sum(F.length(text_or_empty(text)) + 1).alias("size"),
    )
    if weights is None:
        weight = F.pow(size, 1 / temperature)
    else:
        weight_cases = [
            F.when(source_col.eqNullSafe(key), float(value))
            for key, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes_df = materialize(sizes_df.withColumn("weight", weight))
    total_weight, total_size = sizes_df.agg(F.sum("weight"), F.sum(size)).first()
    share = F.col("weight") / float(total_weight or 1)
    rate = share * float((total_size or 0) if budget is None else budget) / size
    return sizes_df.select(
        source_col, "documents", size, share.alias("share"), rate.alias("rate")
    )


def replicate_documents(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Replicate each document at its source's ``rate`` and shuffle all copies globally.

    Adds the zero-based ``copy`` index, the document's number of ``copies`` and the ``shuffle_key``
    that the result is sorted by. All three depend only on ``seed``, ``key`` and the rate, so the mix
    is deterministic across retries and partitionings, and raising a rate only adds copies. Rows with
    equal keys get the same random values. Rows with a null key are hashed on all their columns.
    """
    rates = rates.select(_null_safe_join_key(F.col("source")).alias("source"), "rate")
    fallback_key = F.when(col(key).isNull(), F.to_json(F.struct("*")))
    wrapped_df = wrap_row(
        docs,
        source=_null_safe_join_key(col(source)),
        draw=row_hash([col(key), fallback_key], seed),
    )
    num_copies = poisson_quantile(deterministic_uniform(F.col("draw")), F.col("rate"))
    wrapped_df = lookup(wrapped_df, rates, ["source"], "inner").withColumn(
        "copies", num_copies
    )

    # At very high rates, repartition blocks of copies before exploding them to avoid task skew.
    last_copy = F.col("copies") - 1
    block_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_BLOCK))
    )
    blocks_df = wrapped_df.withColumn("first", F.explode(block_starts))
    if not rates.filter(F.col("rate") > _COPIES_PER_BLOCK).isEmpty():
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks_df = blocks_df.repartition(num_partitions, "draw", "first")
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_BLOCK - 1, last_copy)
    )
    mixed_df = unwrap_row(
        blocks_df.withColumn("copy", F.explode(copy_indices)),
        copy=F.col("copy"),
        copies=F.col("copies"),
        shuffle_key=F.xxhash64("draw", "copy"),
    )
    return mixed_df.orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Probability masses are summed relative to the mass at the lower tail cutoff and normalized by
    their total. This avoids underflow for large means and takes O(sqrt(mean)) steps.
    """
    half_width = _POISSON_TAIL_CUTOFF * F.sqrt(mean) + _POISSON_TAIL_CUTOFF
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + half_width))

    def accumulate_until(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            cumulative_mass = acc["sum"] + acc["mass"]
            next_acc = _state(
                cumulative_mass, acc["mass"] * mean / (count + 1), count + 1
            )
            return F.when(cumulative_mass < target, next_acc).otherwise(acc)

        return F.aggregate(counts, _state(F.lit(0.0), F.lit(1.0), min_count), step)

    return let(
        accumulate_until(F.lit(float("inf")))["sum"] * probability,
        lambda target: accumulate_until(target)["count"],
    )


def _state(total: Column, mass: Column, count: Column) -> Column:
    return F.struct(total.alias("sum"), mass.alias("mass"), count.alias("count"))


def _null_safe_join_key(source: Column) -> Column:
    """Encode a source name as a join key where null matches only null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
