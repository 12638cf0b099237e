"""Render canonical turns as training text, with spans for loss masking."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tableprep.functions.columns import col
from tableprep.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    Turn,
    extract_canonical_turns,
)
from tableprep.llm.frames import text_or_empty, with_struct_fields
from tableprep.operators.joins import lookups
from tableprep.sources.scratch import materialize

_RENDERED_SCHEMA = (
    "struct<formatted: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
)
_MESSAGE_SORT_COLUMNS = ["conv_id", "part", "turn", "role", "content"]
_PIECES_PER_RANGE = 2**30
_ESCAPE_PATTERN = re.compile(r"\\(\\?)")


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing markers for each role's turns.

    Unlisted roles are rendered as ``other[0]``, the role, ``other[1]``, the text and ``other[2]``.
    Texts and roles are escaped by doubling backslashes and inserting a backslash after the first
    character of every control string. This prevents turn injection and makes :meth:`parse` lossless.
    """

    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    def _controls(self) -> list[str]:
        return [
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other,
        ]

    def escape(self, text: str) -> str:
        start_pattern = "|".join(
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._controls()
        )
        return re.sub(rf"\\|{start_pattern}", r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(
        self, turns: Iterable[Turn], loss_roles: Sequence[str]
    ) -> tuple[str, list[dict]]:
        """Return the training text and the code point spans of the text from ``loss_roles``."""
        parts, spans, length = [], [], 0
        for turn in turns:
            role = turn["role"] or ""
            text = self.escape(turn["text"] or "")
            if role in self.markers:
                opening, closing = self.markers[role]
            else:
                opening = self.other[0] + self.escape(role) + self.other[1]
                closing = self.other[2]
            start = length + len(opening)
            if role in loss_roles:
                spans.append({"start": start, "end": start + len(text)})
            parts += [opening, text, closing]
            length = start + len(text) + len(closing)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by :meth:`render` back into turns."""
        turns, position = [], 0
        while position < len(formatted):
            for role, (opening, closing) in self.markers.items():
                if formatted.startswith(opening, position):
                    position += len(opening)
                    break
            else:
                opening, separator, closing = self.other
                role, position = self._until(
                    formatted, position + len(opening), separator
                )
            text, position = self._until(formatted, position, closing)
            turns.append({"role": role, "text": text})
        return turns

    def _until(self, formatted: str, start: int, marker: str) -> tuple[str, int]:
        end = formatted.index(marker, start)
        return self.unescape(formatted[start:end]), end + len(marker)


BRACKET_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[END]"),
)


def format_chats(
    df: DataFrame,
    record_col: str = "record",
    template: ChatTemplate = BRACKET_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Apply :func:`extract_canonical_turns` and add ``formatted`` and ``loss_spans`` columns.

    Each span is a half-open ``[start, end)`` range of code points covering the escaped text of a
    turn from ``loss_roles``, excluding markers. Both columns are null if no layout matches.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_RENDERED_SCHEMA))

    def render(chats: pa.Array) -> pa.Array:
        rendered = [
            template.render(x.as_py(), loss_roles) if x.is_valid else None
            for x in chats
        ]
        return pa.array(rendered, arrow_type)

    canonical_df = extract_canonical_turns(df, record_col, layouts)
    return with_struct_fields(
        canonical_df,
        F.arrow_udf(render, _RENDERED_SCHEMA).asNondeterministic()("turns"),
    )


def messages_from_rows(
    df: DataFrame,
    turns_per_part: int = 256,
    max_messages: int = 1024,
    key: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into ``conv_id``, ``part``, ``piece`` and ``messages``.

    A part spans ``turns_per_part`` turn numbers. If duplicate turn numbers push it over
    ``max_messages`` rows, it is split into pieces. A large conversation is therefore never held in
    memory at once; concatenating its formatted rows by part and piece gives the full text.

    Null roles and texts become empty strings. Null turn numbers sort last, in a null part. Rows
    with the same turn number are all kept, ordered by role and text. Rows with a null key form one
    conversation.
    """
    if min(turns_per_part, max_messages) < 1:
        raise ValueError("turns_per_part and most_messages must be positive")
    turn_number = col(turn_col).cast("bigint")
    turns_df = df.select(
        col(key).alias("conv_id"),
        _integer_divide(turn_number, turns_per_part).alias("part"),
        turn_number.alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("content"),
    ).withColumn("group", F.xxhash64("conv_id", "part"))
    group_sizes_df = turns_df.groupBy("group").count()
    skewed_groups_df = materialize(
        group_sizes_df.where(F.col("count") > max_messages).select("group")
    )
    first_piece = F.lit(0).cast("bigint")
    if skewed_groups_df.isEmpty():
        return _collect_messages(turns_df.withColumn("piece", first_piece))
    unskewed_df, skewed_df = lookups(
        turns_df, skewed_groups_df, ["group"], ["left_anti", "left_semi"]
    )
    single_piece_df = _collect_messages(unskewed_df.withColumn("piece", first_piece))
    return single_piece_df.union(
        _collect_messages(_split_into_pieces(skewed_df, max_messages))
    )


def _split_into_pieces(turns_df: DataFrame, piece_size: int) -> DataFrame:
    """Range-partition the turns and assign a ``piece`` to every ``piece_size`` turns in a range.

    Duplicate turns are shuffled as one row with a count, and expanded only after repartitioning
    by piece.
    """
    ranges_df = (
        turns_df.groupBy(_MESSAGE_SORT_COLUMNS)
        .count()
        .repartitionByRange(*_MESSAGE_SORT_COLUMNS)
    )
    # Materialize so that the partition IDs cannot change on recomputation.
    ranges_df = materialize(
        ranges_df.withColumn("range", F.spark_partition_id().cast("bigint"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("range").orderBy(*_MESSAGE_SORT_COLUMNS)
    )
    offsets_df = ranges_df.withColumn(
        "end", F.col("range") * _PIECES_PER_RANGE * piece_size + running_count
    )
    start = F.col("end") - F.col("count")
    end = F.col("end")
    piece = F.col("piece")
    piece_ids = F.sequence(
        _integer_divide(start, piece_size), _integer_divide(end - 1, piece_size)
    )
    pieces_df = offsets_df.withColumn("piece", F.explode(piece_ids)).repartition(
        "conv_id", "part", "piece"
    )
    num_copies = F.least(end, (piece + 1) * piece_size) - F.greatest(
        start, piece * piece_size
    )
    return pieces_df.withColumn("copy", F.explode(F.sequence(F.lit(1), num_copies)))


def _collect_messages(turns_df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "content")))
    messages = F.transform(sorted_turns, lambda message: message.dropFields("turn"))
    return turns_df.groupBy("conv_id", "part", "piece").agg(messages.alias("messages"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
