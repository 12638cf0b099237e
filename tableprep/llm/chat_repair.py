"""Repair conversations with blank, duplicate, truncated or non-alternating turns.

Built-in Spark functions detect defects and apply edits. Only one character per turn is sent to
Python, for :mod:`~tableprep.llm.turn_alignment`. A typical conversation is shuffled once. A long one
is split into parts that are repaired in parallel; the single task that links them reads only their
costs.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from tableprep.functions.columns import row_hash
from tableprep.llm import turn_alignment as alignment
from tableprep.llm.frames import let, text_or_empty
from tableprep.operators.joins import lookup, lookups
from tableprep.operators.ordering import with_exclusive_running_total
from tableprep.sources.scratch import materialize
from tableprep.sources.tables import ensure_parallelism

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURN_SORT_COLUMNS = ("turn", "role", "opening", "digest")
_SORT_PREFIX_CHARS = 64
_MAX_LONG = 2**63 - 1
_TURN_SOURCES_TYPE = pa.list_(pa.struct({"source": pa.int32(), "role": pa.string()}))
_REPAIR_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": _TURN_SOURCES_TYPE}
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"before": pa.string(), "after": pa.string(), "cost": pa.int64()})
)


def repair_conversations(df: DataFrame, part_turns: int = 256) -> DataFrame:
    """Apply the minimum-cost edits that make roles alternate in each conversation.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    sorted by number, nulls first, with ties broken by role, the text's first 64 characters and its
    digest. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and roles are identified by their initial. Each turn is classified by the first
    defect that applies:

    ``blank``
        Contains only ASCII whitespace. The turn is deleted.
    ``duplicate``
        Has the same role and text as an earlier turn, e.g. a duplicate row. The turn is deleted.
    ``truncated``
        Does not end in ``.``, ``!`` or ``?``. Keeping the turn incurs a cost.

    Returns one row per ``conv_id`` and ``part`` (zero-based, out of ``parts``), covering at most
    ``part_turns`` input turns. Each row has the repaired ``turns``, the ``audit`` of edits and their
    ``cost``, and counts of defects, ``illegal`` role transitions and ``gaps`` in the numbering. Once
    concatenated or summed across parts, these do not depend on ``part_turns``. Inserted turns have
    empty text and a null turn number.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    role, text = (F.make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
    turns = df.select(
        "conv_id",
        row_hash([F.col("conv_id")]).alias("group"),
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    turn_counts = turns.groupBy("group").count()
    long_groups = materialize(
        turn_counts.where(F.col("count") > part_turns).select("group")
    )
    if long_groups.isEmpty():
        return _repair_parts(_group_as_single_part(turns))
    short_df, long_df = lookups(
        turns, long_groups, ["group"], ["left_anti", "left_semi"]
    )
    return _repair_parts(_group_as_single_part(short_df)).unionByName(
        _repair_parts(_split_into_parts(long_df, part_turns))
    )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize :func:`repair_conversations` output as counts, audit and digest per conversation.

    ``repaired_sha256`` hashes the ``role:text`` lines of the repaired turns. A ``conv_id`` in
    ``expected`` with no turns gets zero counts, an empty audit and the digest of the empty string.
    SHA-256 is sequential, so the parts of a long conversation stream through one task.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    single_part_df = repaired.where("parts = 1").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
    multi_part_df = repaired.where("parts > 1").withColumn("lines", lines).drop("turns")
    schema = to_arrow_schema(single_part_df.schema.toNullable())

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_joined(conv_parts)}], schema
            )

    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    report = single_part_df.unionByName(
        sorted_df.mapInArrow(merge_parts, single_part_df.schema.toNullable())
    )
    if expected is None:
        return report
    combined_df = report.unionByName(
        expected.select("conv_id").distinct(), allowMissingColumns=True
    )
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": F.sha2(F.lit(""), 256),
    }
    return combined_df.groupBy("conv_id").agg(
        *[
            F.coalesce(F.max(name), F.lit(value)).alias(name)
            for name, value in defaults.items()
        ]
    )


def _joined(parts: Iterator[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        counts = {name: min(n + part[name], _MAX_LONG) for name, n in counts.items()}
        audits.append(part["audit"])
        for line in part["lines"]:
            digest.update(separator + line.encode())
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _add_turn_metadata(turns: DataFrame) -> DataFrame:
    """Add the sort tiebreaker columns and ``ending``, the text's last non-whitespace character."""
    role, text = F.col("role"), F.col("text")
    speaker_key = F.to_json(F.struct("conv_id", role))
    return turns.withColumns(
        {
            "opening": F.left(text, F.lit(_SORT_PREFIX_CHARS)),
            "digest": F.sha2(F.concat(speaker_key, text), 256),
            "ending": F.right(F.rtrim(text, F.lit(_WHITE_SPACE)), F.lit(1)),
        }
    )


def _group_as_single_part(turns: DataFrame) -> DataFrame:
    """Collect each conversation's turns into a single part."""
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_SORT_COLUMNS, "text", "ending"))
    )
    parts = (
        _add_turn_metadata(turns.repartition("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )

    def flag_duplicates(digests: Column) -> Column:
        return F.transform(
            digests, lambda digest, index: F.array_position(digests, digest) <= index
        )

    return parts.withColumns(
        {
            "repeats": let(F.col("turns.digest"), flag_duplicates),
            "part": F.lit(0),
            "parts": F.lit(1),
            "states": F.lit(alignment.START + alignment.END),
            "previous": F.lit(None).cast("struct<turn: bigint, role: string>"),
        }
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts, each with its boundary ``states`` and ``previous`` turn."""
    numbered_df = materialize(
        _add_turn_metadata(turns).withColumn("serial", F.monotonically_increasing_id())
    )
    sort_columns = ["conv_id", *_TURN_SORT_COLUMNS, "serial"]
    indexed_df = materialize(
        with_exclusive_running_total(numbered_df, sort_columns, F.lit(1), "at")
    )
    occurrences = indexed_df.groupBy("digest").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    duplicates = materialize(occurrences.where("first < last").drop("last"))
    is_duplicate = F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias(
        "repeat"
    )
    collected_turns = F.collect_list(
        F.struct("at", "turn", "role", "text", "ending", is_duplicate)
    )
    parts = materialize(
        lookup(indexed_df, duplicates, ["digest"])
        .groupBy("conv_id", F.expr(f"at div {part_turns}"))
        .agg(F.min("at").alias("at"), F.sort_array(collected_turns).alias("turns"))
        .select("conv_id", "at", "turns", F.col("turns.repeat").alias("repeats"))
    )

    last_turn = F.element_at("turns", -1)
    last_turn = F.struct(
        last_turn["turn"].alias("turn"), _role_initial(last_turn).alias("role")
    ).alias("last")
    summaries = ensure_parallelism(
        parts.select("conv_id", "at", last_turn, _role_pattern().alias("pattern"))
    )
    transitions = F.arrow_udf(_compute_transitions, from_arrow_type(_TRANSITIONS_TYPE))(
        "pattern"
    ).alias("passages")
    summaries = summaries.select(
        "conv_id", F.struct("at", "last", transitions).alias("outline")
    )
    chains = summaries.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("outline")).alias("chain")
    )
    boundary_states = F.arrow_udf(_compute_boundary_states, "array<string>")(
        "chain.passages"
    )
    previous = F.array_insert(F.col("chain.last"), 1, F.lit(None))
    chains = chains.select(
        "chain.at", boundary_states.alias("states"), previous.alias("previous")
    )
    contexts = chains.select(
        F.size("at").alias("parts"),
        F.posexplode(F.arrays_zip("at", "states", "previous")).alias("part", "context"),
    )
    contexts = materialize(
        contexts.where("part < parts").select("part", "parts", "context.*")
    )
    return parts.join(contexts.hint("merge"), "at")


def _repair_parts(parts: DataFrame) -> DataFrame:
    turns = F.col("turns")

    def sum_over_pairs(metric: Callable[[Column, Column], Column]) -> Column:
        """Sum ``metric`` over each turn and its predecessor, if it has one."""

        def evaluate_turn(turn: Column, index: Column) -> Column:
            previous = F.col("previous")
            within_part = F.when(index > 0, metric(F.get(turns, index - 1), turn))
            return within_part.when(
                previous.isNotNull(), metric(previous, turn)
            ).otherwise(0)

        def saturating_add(total: Column, value: Column) -> Column:
            return F.coalesce(F.try_add(total, value), F.lit(_MAX_LONG))

        return F.aggregate(
            F.transform(turns, evaluate_turn), F.lit(0).cast("bigint"), saturating_add
        )

    def count_missing_turns(previous: Column, current: Column) -> Column:
        low, high = previous["turn"], current["turn"]
        return F.when(low < high, F.try_subtract(high - 1, low)).otherwise(0)

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        return (
            ~F.concat(_role_initial(previous), _role_initial(current)).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).cast("int")

    def apply_edit(step: Column) -> Column:
        source = F.get(turns, step["source"])
        return F.struct(
            source["turn"].alias("turn"),
            F.coalesce(step["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
        )

    plan = F.arrow_udf(_plan_repairs, from_arrow_type(_REPAIR_PLAN_TYPE))(
        "pattern", "states"
    )
    planned_df = parts.withColumn("pattern", _role_pattern()).withColumn("plan", plan)
    blank_count = F.size(F.filter(turns, lambda turn: turn["ending"] == ""))
    counts = {
        "gaps": sum_over_pairs(count_missing_turns),
        "blank": blank_count,
        "duplicate": F.regexp_count("pattern", F.lit(alignment.UNUSABLE)) - blank_count,
        "truncated": F.regexp_count("pattern", F.lit("[A-Z]")),
        "illegal": sum_over_pairs(is_illegal_transition),
        "cost": F.col("plan.cost"),
    }
    return planned_df.select(
        "conv_id",
        "part",
        "parts",
        F.transform("plan.turns", apply_edit).alias("repaired"),
        F.col("plan.audit").alias("audit"),
        *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS],
    ).withColumnRenamed("repaired", "turns")


def _role_initial(turn: Column) -> Column:
    return F.left(turn["role"], F.lit(1))


def _role_pattern() -> Column:
    def encode_turn(turn: Column, is_duplicate: Column) -> Column:
        initial = _role_initial(turn)
        speaker = F.when(initial.isin(*"sua"), initial).otherwise(alignment.OTHER_ROLE)
        return (
            F.when((turn["ending"] == "") | is_duplicate, alignment.UNUSABLE)
            .when(turn["ending"].isin(*_SENTENCE_ENDS), speaker)
            .otherwise(F.translate(speaker, "suao", "SUAO"))
        )

    # Use a generator (explode) to keep the pattern in its own column. Spark cannot plan a Python
    # UDF once nested lambdas have been inlined into its argument.
    return F.explode(
        F.array(F.array_join(F.zip_with("turns", "repeats", encode_turn), ""))
    )


def _plan_repairs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    aligner = alignment.TurnAligner()
    for patterns, states in batches:
        plans = []
        for pattern, (start_state, end_state) in zip(
            patterns.to_pylist(), states.to_pylist()
        ):
            cost, audit = aligner.repair(pattern, start_state, end_state)
            plans.append(
                (cost, audit, list(_iter_turn_sources(pattern, audit, start_state)))
            )
        yield pa.array(plans, _REPAIR_PLAN_TYPE)


def _iter_turn_sources(
    pattern: str, audit: str, speaker: str
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source index (None if inserted) and new role (None if unchanged)."""
    source_index = 0
    for edit in audit:
        if edit == alignment.KEEP:
            speaker = pattern[source_index].lower()
            yield source_index, None
        elif edit != alignment.DELETE:
            role = "assistant" if speaker == "u" else "user"
            speaker = role[0]
            yield (source_index if edit == alignment.REROLE else None), role
        source_index += edit != alignment.INSERT


def _compute_transitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    aligner = alignment.TurnAligner()
    for patterns in batches:
        yield pa.array(map(aligner.passages, patterns.to_pylist()), _TRANSITIONS_TYPE)


def _compute_boundary_states(chains: pa.Array) -> pa.Array:
    def get_state_pairs(parts: list[list[dict]]) -> list[str]:
        states = alignment.find_boundary_states(
            [[(*transition.values(),) for transition in part] for part in parts]
        )
        return [states[index : index + 2] for index in range(len(parts))]

    return pa.array(
        [get_state_pairs(parts.as_py()) for parts in chains], pa.list_(pa.string())
    )
