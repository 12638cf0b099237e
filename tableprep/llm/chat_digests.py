"""Round-trip digests for verifying that chat formatting and loss masking preserve all content."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableprep.llm.chat_format import BRACKET_TEMPLATE, format_chats, messages_from_rows
from tableprep.operators.joins import lookups
from tableprep.sources.scratch import materialize

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, layout string"
)
_PIECE_KEY_COLUMNS = ["conv_id", "part", "piece"]
_JOIN_TYPES = ["left_anti", "left_semi"]
_ROWS_PER_BATCH = 256


def compute_formatted_digests(
    turns_df: DataFrame, build_record: Callable[[Column], Column] = F.struct
) -> DataFrame:
    """Format a DataFrame of turns, then hash the turns and loss text parsed from the output.

    Turns are grouped by :func:`~tableprep.llm.chat_format.messages_from_rows`, and ``build_record``
    converts their ``messages`` column into the record to format. Returns one row per ``conv_id``.
    """

    def format_parts(parts_df: DataFrame) -> DataFrame:
        chats_df = format_chats(
            parts_df.select(
                *_PIECE_KEY_COLUMNS, build_record(F.col("messages")).alias("record")
            )
        )
        return chats_df.select(*_PIECE_KEY_COLUMNS, "layout", "formatted", "loss_spans")

    parts_df = messages_from_rows(turns_df)
    multipart_ids_df = materialize(
        parts_df.groupBy("conv_id").count().where("count > 1").select("conv_id")
    )
    # Only multipart conversations need to be shuffled back together after formatting.
    key = F.col("conv_id")
    single_part_df, multipart_df = lookups(
        parts_df.where(key.isNotNull()), multipart_ids_df, ["conv_id"], _JOIN_TYPES
    )
    multipart_df = format_parts(
        multipart_df.union(parts_df.where(key.isNull()))
    ).repartition(key)
    multipart_df = multipart_df.sortWithinPartitions(
        key, F.asc_nulls_last("part"), "piece"
    )
    ordered_df = format_parts(single_part_df).union(multipart_df)
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return ordered_df.mapInArrow(digest_batches, schema)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Compute the digests and counts for one conversation.

    SHA-256 is sequential, so the parts must be streamed in order through a single task.
    """
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        formatted = part["formatted"]
        totals.setdefault("layout", part["layout"])
        totals["formatted_chars"] += len(formatted)
        for turn in BRACKET_TEMPLATE.parse(formatted):
            totals["n_turns"] += 1
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        for span in part["loss_spans"]:
            text = BRACKET_TEMPLATE.unescape(formatted[span["start"] : span["end"]])
            totals["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
