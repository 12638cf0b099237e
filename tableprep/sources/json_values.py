"""Shred JSON documents with an unknown schema into a table with one row per value.

Spark's parsers are too lenient for validation and can lose data: they accept trailing text after
the first value and round long numbers. Documents are therefore parsed with Python's strict decoder
inside Spark tasks.

The root path is ``$``. Array elements append ``[]``. Object members append ``.`` and their key,
with each backslash, ``.`` and ``[`` escaped by a backslash.
"""

import json
import re
import sys
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType
from pyspark.sql.pandas.types import from_arrow_schema

from tableprep.functions import text
from tableprep.functions.columns import col, total

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT, MISSING, INVALID = "$", "missing", "invalid"

_VALUE = pa.schema(
    {
        "path": pa.binary(),
        "positions": pa.list_(pa.int32()),
        "json_type": pa.string(),
        "value": pa.binary(),
        "first_in_row": pa.bool_(),
        "row_values": pa.int64(),
        "document": pa.binary(),
    }
)
_VALUES_PER_BATCH = 50_000
_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\.["})
_PATH_SEGMENT = re.compile(r"\[\]|\.((?:\\.|[^\\.\[])*)", re.DOTALL)
_SHORT_INTEGER = re.compile(r"-?[0-9]{1,19}")
# Maps the non-null JSON types observed at a path to its Spark type.
_JSON_TO_SPARK_TYPES = {
    "object": "struct",
    "array": "array",
    "string": "string",
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
    "integer,number": "double",
}


def shred(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Flatten the JSON in ``column`` to one row per value, containers included, without a shuffle.

    Each output row has the source row's ``key`` and a unique ``row`` ID, plus the value's ``path``,
    its ``positions`` in the enclosing arrays and its ``json_type``. ``value`` is the decoded string,
    or the original literal for a number or boolean. ``first_in_row`` flags one value per path and
    type in each document. Root rows also have the value count in ``row_values``, and the whole
    ``document`` as a variant if it can be represented as one.

    A SQL null produces a single root row of type ``missing``. Text that is not exactly one JSON
    value, has duplicate object keys or exceeds Python's recursion limit produces a single root row
    of type ``invalid``, with that text as its value.
    """
    indexed_df = rows.select(
        col(key).alias("key"),
        F.monotonically_increasing_id().alias("row"),
        col(column).cast("binary").alias("text"),
    )
    schema = StructType([*indexed_df.schema[:2], *from_arrow_schema(_VALUE)])
    conversions = {
        name: F.col(name).cast("string") for name in ("path", "value", "document")
    }
    conversions["document"] = F.try_parse_json(conversions["document"])
    return indexed_df.mapInArrow(_shred_batches, schema).withColumns(conversions)


def profile_paths(values: DataFrame) -> DataFrame:
    """Count values and source rows per ``path`` and ``json_type``.

    Expects materialized :func:`shred` output. Also computes exact ``distinct_values`` for strings,
    integers and booleans, and the min and max for integers. Equal values are partially aggregated
    before the shuffle, and each path's values are spread across all tasks to avoid skew.
    """
    json_type = F.col("json_type")
    value = F.col("value")
    int_value = F.when(json_type == "integer", value.cast("bigint")).alias("integer")
    dedup_key = F.when(json_type.isin("string", "boolean"), text.text_dedup_key(value))
    value_counts = values.groupBy("path", json_type, int_value, dedup_key).agg(
        F.count("*").alias("n"), F.count_if("first_in_row").alias("present")
    )
    total_rows = values.where(F.col("path") == ROOT).agg(F.count("*")).scalar()
    path_stats = value_counts.groupBy("path", json_type).agg(
        total("n").alias("n"),
        total("present").alias("present_rows"),
        F.when(json_type.isin("string", "integer", "boolean"), F.count("*")).alias(
            "distinct_values"
        ),
        F.min("integer").alias("min_integer"),
        F.max("integer").alias("max_integer"),
    )
    row_fraction = (F.col("present_rows") / total_rows).alias("share")
    return path_stats.select(
        *path_stats.columns[:4], row_fraction, *path_stats.columns[4:]
    )


def merge_types(paths: DataFrame) -> DataFrame:
    """Infer a ``merged_type`` across all valid documents for each path from :func:`profile_paths`.

    Integers mixed with other numbers widen to ``double``. Any other mix of types, or an all-null
    path, falls back to ``variant``.
    """
    valid_paths = paths.where(~F.col("json_type").isin(MISSING, INVALID))
    path_types = valid_paths.groupBy("path").agg(
        F.sort_array(F.collect_set("json_type")).alias("json_types")
    )
    type_map = F.create_map(
        *[F.lit(part) for entry in _JSON_TO_SPARK_TYPES.items() for part in entry]
    )
    merged_type = F.try_element_at(
        type_map, F.array_join(F.array_remove("json_types", "null"), ",")
    )
    return path_types.withColumn(
        "merged_type", F.coalesce(merged_type, F.lit("variant"))
    )


def build_nested_type(merged_types: Mapping[str, str]) -> DataType:
    """Build the Spark type of a document from the ``merged_type`` of each path."""
    members: dict[str, dict[str, str]] = {}
    for path in sorted(merged_types.keys() - {ROOT}):
        *_, last_segment = _PATH_SEGMENT.finditer(path)
        name = re.sub(r"(?s)\\(.)", r"\1", last_segment[1] or "")
        if last_segment[0] != "[]":
            members.setdefault(path[: last_segment.start()], {})[name] = path

    def build_type(path: str) -> DataType:
        merged_type = merged_types.get(path, "variant")
        if merged_type == "array":
            return ArrayType(build_type(f"{path}[]"))
        if merged_type != "struct":
            return DataType.fromDDL(merged_type)
        fields = [
            StructField(name, build_type(child))
            for name, child in members.get(path, {}).items()
        ]
        return StructType(fields) if fields else VariantType()

    return build_type(ROOT)


def _shred_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Keep numeric literals as their original bytes, which also distinguishes them from strings.
    decoder = json.JSONDecoder(
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
        object_pairs_hook=_build_object,
    )
    for batch in batches:
        row_indices, values = [], []
        for row_index, document in enumerate(batch["text"].to_pylist()):
            records = _shred_document(document, decoder)
            row_indices += [row_index] * len(records)
            values += records
            if len(values) >= _VALUES_PER_BATCH or row_index == len(batch) - 1:
                id_batch = batch.select(["key", "row"]).take(row_indices)
                columns = map(pa.array, zip(*values), _VALUE.types)
                yield pa.record_batch(
                    [*id_batch.columns, *columns], ["key", "row", *_VALUE.names]
                )
                row_indices, values = [], []


def _shred_document(document: bytes | None, decoder: json.JSONDecoder) -> list[tuple]:
    root = ROOT.encode()
    if document is None:
        return [(root, (), MISSING, None, True, 1, None)]
    try:
        stack = [(root, (), decoder.decode(document.decode()))]
    except (ValueError, RecursionError):
        return [(root, (), INVALID, document, True, 1, None)]
    records, seen = [], set()
    while stack:
        path, positions, value = stack.pop()
        json_type, encoded = _classify_value(value)
        records.append(
            (
                path,
                positions,
                json_type,
                encoded,
                (path, json_type) not in seen,
                None,
                None,
            )
        )
        seen.add((path, json_type))
        if json_type == "object":
            child_paths = (
                path + _encode_utf8(f".{name.translate(_ESCAPES)}") for name in value
            )
            stack += [
                (child_path, positions, member)
                for child_path, member in zip(child_paths, value.values())
            ]
        elif json_type == "array":
            stack += [
                (path + b"[]", (*positions, i), element)
                for i, element in enumerate(value)
            ]
    records[0] = (*records[0][:-2], len(records), document)
    return records


def _classify_value(value: object) -> tuple[str, bytes | None]:
    if isinstance(value, str):
        return "string", _encode_utf8(value)
    if isinstance(value, bytes):
        is_integer = (
            _SHORT_INTEGER.fullmatch(value.decode()) and -(2**63) <= int(value) < 2**63
        )
        return "integer" if is_integer else "number", value
    if isinstance(value, bool):
        return "boolean", b"true" if value else b"false"
    return {dict: "object", list: "array"}.get(type(value), "null"), None


def _encode_utf8(decoded: str) -> bytes:
    """Encode as UTF-8, preserving lone surrogates, which JSON escapes allow but UTF-8 does not."""
    return decoded.encode(errors="surrogatepass")


def _build_object(members: list[tuple[str, object]]) -> dict:
    by_key = dict(members)
    if len(by_key) < len(members):
        raise ValueError("a key is repeated")
    return by_key


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
