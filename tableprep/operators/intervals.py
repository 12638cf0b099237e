"""Range joins on a key and a time interval, implemented as equi-joins on time bins.

Spark runs a range join by comparing all pairs of rows for a key. Here rows are compared only
within a *cell*: a (key, bin) pair. Oversized cells are split until they are small, so a hot key
costs about the same per row as any other and is spread across tasks. Cells that cannot be split
by time, such as many rows at one timestamp, are salted into *tiles*: a (row salt, period salt) pair.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col, cols, make_unique_name
from tableprep.functions.times import to_micros
from tableprep.operators.joins import lookup
from tableprep.sources.scratch import Materializer, materialize

_CELL_COLUMNS = ["key", "bin"]
_PROBE_COLUMNS = ["probe", *_CELL_COLUMNS, "earliest", "latest"]
_SALT_COUNT_COLUMNS = ["row_shares", "period_shares"]
_LEAST_LONG, _GREATEST_LONG = -(2**63), 2**63 - 1
_MAX_BINS_PER_SPLIT = 4096


def point_in_time_join(
    rows: DataFrame,
    periods: DataFrame,
    key: str,
    time: str,
    just_before: bool = False,
    start: str = "valid_from",
    end: str = "valid_to",
    crowd: int = 64,
    tile_rows: int = 50_000,
) -> DataFrame:
    """Left-join each row on ``key`` to the ``periods`` valid at, or ``just_before``, its ``time``.

    A period covers [``start``, ``end``), where null means unbounded. A row is returned once per
    matching period, or once with nulls if none match, including when its key or time is null.
    Columns of ``periods`` get underscores appended if their names collide with those of ``rows``.

    Bins are split until none has more than ``crowd`` distinct timestamps, and a period is replicated
    to each bin it overlaps. A bin that still exceeds ``tile_rows`` rows or periods is salted across
    tasks. Neither threshold affects the result. Both tables are scanned more than once.
    """
    first = F.col("first")
    last = F.col("last")
    event_time = F.col("at")
    min_time = F.lit(_LEAST_LONG)
    period_cols = [name for name in periods.columns if name != key]
    probes = rows.select(
        F.struct(*cols(rows.columns)),
        col(key),
        min_time,
        to_micros(col(time)) - int(just_before),
    ).toDF("row", *_CELL_COLUMNS, "at")
    intervals = periods.filter(col(key).isNotNull()).select(
        F.struct(*cols(period_cols)),
        col(key),
        min_time,
        F.coalesce(to_micros(col(start)), min_time),
        F.coalesce(to_micros(col(end)) - 1, F.lit(_GREATEST_LONG)),
    )
    intervals = intervals.toDF("period", *_CELL_COLUMNS, "first", "last").filter(
        first <= last
    )
    is_joinable = F.col("key").isNotNull() & event_time.isNotNull()
    salted_probes, intervals = _salt_large_cells(
        *_split_skewed_bins(probes.filter(is_joinable), intervals, crowd, tile_rows)
    )
    # When a bin's periods are salted, no single tile can determine that a row is unmatched.
    has_salted_periods = F.col("period_shares") > 1
    # Coverage shows whether any period matches, using at most one row per distinct time in the bin.
    coverage = intervals.filter(has_salted_periods).withColumn(
        "first", F.greatest(first, "bin")
    )
    coverage = coverage.groupBy(*_CELL_COLUMNS, "row_share", "first").agg(
        F.max(last).alias("last")
    )

    def range_join(
        left: DataFrame, right: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        right = right.withColumnsRenamed({name: f"its_{name}" for name in on})
        keys_match = F.expr(" AND ".join(f"{name} = its_{name}" for name in on))
        return left.join(
            right.hint("merge"), keys_match & event_time.between(first, last), how
        )

    tile_keys = [*_CELL_COLUMNS, "row_share", "period_share"]
    joined = range_join(
        salted_probes, intervals.drop(*_SALT_COUNT_COLUMNS), tile_keys, "left"
    )
    joined = joined.filter(first.isNotNull() | ~has_salted_periods).select(
        "row", "period"
    )
    unresolved = salted_probes.filter(has_salted_periods).filter("period_share = 0")
    unmatched = range_join(unresolved, coverage, tile_keys[:-1], "left_anti")
    unmatched = unmatched.select("row").union(probes.filter(~is_joinable).select("row"))
    output_cols = list(rows.columns)
    for name in period_cols:
        output_cols.append(make_unique_name(name, output_cols))
    joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.select("row.*", "period.*").toDF(*output_cols)


def preceding_within(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    sequence: str,
    time: str,
    lookback: timedelta,
    keep: Materializer,
    block_bits: int = 6,
) -> DataFrame:
    """Find the greatest candidate ``sequence`` below each row's own, returned as ``preceding``.

    A candidate must share the row's ``key`` and have a ``time`` from 0 to ``lookback`` before the
    row's, inclusive. Unmatched rows are dropped. ``sequence`` is a unique integer and need not
    increase with time. No join compares a row with more than ``2 ** block_bits`` others.
    """
    lookback_us = lookback // timedelta(microseconds=1)
    event_time = to_micros(col(time))
    # Bins are as wide as the lookback window, so it spans only the row's bin and the previous one.
    current_bin = event_time - F.pmod(event_time, F.lit(lookback_us + 1))
    search_bins = F.explode(F.array(current_bin, current_bin - lookback_us - 1))
    probes = rows.select(
        col(sequence),
        col(key),
        search_bins,
        event_time - lookback_us,
        event_time,
        col(sequence),
    )
    items = candidates.select(
        col(key), current_bin, col(sequence), event_time, event_time
    )
    probes = probes.toDF(*_PROBE_COLUMNS, "rank")
    items = items.toDF(*_CELL_COLUMNS, "place", "first", "last")
    matches = _find_nearest_preceding(probes.dropna(), items.dropna(), block_bits, keep)
    return matches.groupBy(F.col("probe").alias(sequence)).agg(
        F.max("found").alias("preceding")
    )


def _split_skewed_bins(
    probes: DataFrame, intervals: DataFrame, crowd: int, tile_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split skewed cells. Each bin has a power-of-two width and is identified by its start time.

    Also returns the cells that remain oversized, with the number of salt buckets for each side.
    """
    low = F.col("low")
    high = F.col("high")
    shift = F.col("shift")
    current_bin = F.col("bin")

    def to_bin_index(micros: Column) -> Column:
        return F.call_function("shiftright", micros, shift)

    def to_bin_start(bin_index: Column) -> Column:
        return F.coalesce(F.call_function("shiftleft", bin_index, shift), current_bin)

    num_bins = F.least(4 * F.col("n") / crowd, F.lit(_MAX_BINS_PER_SPLIT))
    exponent = F.greatest(
        F.log2((high.cast("decimal(20)") - low) / num_bins), F.lit(0)
    ).cast("int")
    overlapping_bins = F.sequence(
        to_bin_index(F.greatest("first", low)), to_bin_index(F.least("last", high))
    )
    is_skewed = (F.col("n") > crowd) & (low < high)
    is_row = F.col("is_row")
    start_in_bin = F.when(F.col("first") >= current_bin, F.col("first"))
    while True:
        timestamps = probes.select(*_CELL_COLUMNS, "at", F.lit(True).alias("is_row"))
        timestamps = timestamps.union(
            intervals.select(*_CELL_COLUMNS, start_in_bin, F.lit(False))
        )
        cell_stats = timestamps.groupBy(*_CELL_COLUMNS).agg(
            F.count("at").alias("n"),
            F.min("at").alias("low"),
            F.max("at").alias("high"),
            (F.floor(F.count_if(is_row) / (tile_rows + 1)) + 1).alias("row_shares"),
            (F.floor(F.count_if(~is_row) / (tile_rows + 1)) + 1).alias("period_shares"),
        )
        large_cells = materialize(
            cell_stats.filter(is_skewed | (F.greatest(*_SALT_COUNT_COLUMNS) > 1))
        )
        skewed_cells = large_cells.filter(is_skewed).select(
            *_CELL_COLUMNS, low, high, exponent.alias("shift")
        )
        if skewed_cells.isEmpty():
            return (
                probes,
                intervals,
                large_cells.select(*_CELL_COLUMNS, *_SALT_COUNT_COLUMNS),
            )
        rebinned = lookup(probes, skewed_cells, _CELL_COLUMNS).withColumn(
            "bin", to_bin_start(to_bin_index(F.col("at")))
        )
        replicated = lookup(intervals, skewed_cells, _CELL_COLUMNS).filter(
            low.isNull() | (F.col("last") >= low)
        )
        replicated = replicated.withColumn(
            "number", F.explode_outer(F.when(shift.isNotNull(), overlapping_bins))
        )
        replicated = replicated.withColumn("bin", to_bin_start(F.col("number")))
        probes = materialize(rebinned.select(*probes.columns))
        intervals = materialize(replicated.select(*intervals.columns))


def _salt_large_cells(
    probes: DataFrame, intervals: DataFrame, large_cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each side of ``large_cells`` and replicate it across the other side's salt values."""
    if large_cells.isEmpty():
        default_salts = {
            "row_share": F.lit(0),
            "period_share": F.lit(0),
            "period_shares": F.lit(1),
        }
        return probes.withColumns(default_salts), intervals.withColumns(default_salts)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # Salt by row ID to spread duplicate rows. Materializing keeps the salt stable across reads.
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.col(f"{salt_col}s")
        )
        salted = (
            lookup(df, large_cells, _CELL_COLUMNS)
            .fillna(1, _SALT_COUNT_COLUMNS)
            .withColumn(salt_col, salt)
        )
        other_salts = F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1))
        return materialize(salted.withColumn(other_salt_col, other_salts))

    return add_salt(probes, "row_share", "period_share"), add_salt(
        intervals, "period_share", "row_share"
    )


def _find_nearest_preceding(
    probes: DataFrame, items: DataFrame, block_bits: int, keep: Materializer
) -> DataFrame:
    """Find the greatest ``place`` below each probe's ``rank`` among items in its time range.

    Skewed cells are split into blocks by ``place``. A probe with no match in its own block
    recursively searches the blocks, each treated as an item spanning its min and max time, and
    then searches within the matching block.
    """
    skewed_cells = keep(
        items.groupBy(*_CELL_COLUMNS).count().filter(F.col("count") > 2**block_bits)
    )
    if skewed_cells.isEmpty():
        return _match_probes(probes, items, _CELL_COLUMNS)
    is_skewed = F.col("count").isNotNull()
    block_keys = [*_CELL_COLUMNS, "block"]

    def with_block(rows: DataFrame, position_col: str) -> DataFrame:
        block = F.when(is_skewed, F.shiftright(position_col, block_bits)).otherwise(0)
        return keep(
            lookup(rows, skewed_cells, _CELL_COLUMNS).withColumn("block", block)
        )

    probes = with_block(probes, "rank")
    items = with_block(items, "place")
    same_block_matches = keep(_match_probes(probes, items, block_keys))
    unmatched = probes.filter(is_skewed).join(
        same_block_matches.hint("merge"), _PROBE_COLUMNS, "left_anti"
    )
    blocks = items.filter(is_skewed).groupBy(
        *_CELL_COLUMNS, F.col("block").alias("place")
    )
    blocks = blocks.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    block_probes = unmatched.select(*_PROBE_COLUMNS, F.col("block").alias("rank"))
    routed_probes = _find_nearest_preceding(
        block_probes, blocks, block_bits, keep
    ).withColumnRenamed("found", "block")
    earlier_block_matches = _match_probes(
        routed_probes.withColumn("rank", F.lit(_GREATEST_LONG)), items, block_keys
    )
    return same_block_matches.union(earlier_block_matches)


def _match_probes(probes: DataFrame, items: DataFrame, on: Sequence[str]) -> DataFrame:
    pairs = probes.join(items.hint("merge"), list(on))
    matches = pairs.filter("place < rank AND first <= latest AND last >= earliest")
    return matches.groupBy(*_PROBE_COLUMNS).agg(F.max("place").alias("found"))
