"""Parse XML into *entries*: one row per record, corrupt input or piece of other markup.

Spark's XML reader does not reliably detect malformed files. It accepts a file truncated between
two records, returns the records preceding any other corruption, and reads an attribute ``id``
as ``Id``. Validation therefore uses expat, run inside Spark tasks.

Every entry has these columns, after those of the input:

``kind``
    :data:`RECORD`, :data:`CORRUPT` or :data:`MARKUP`.
``problem``
    The error message for a corrupt entry.
the raw column of each field
    The attribute value as XML defines it: decoded, spaces preserved, null if absent. Without
    fields there is instead one map of all ``attributes``, plus the record's ``children`` and their
    ``shape`` for :mod:`~tableprep.sources.xml_nesting`.
"""

import io
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice
from urllib.parse import quote
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from tableprep.functions.columns import cols
from tableprep.sources.bzip2_blocks import is_bzip2, partial_checksum, rotate_checksum
from tableprep.sources.filesystem import qualify_path
from tableprep.sources.scratch import materialize, new_scratch_path
from tableprep.sources.xml_nesting import record_pages
from tableprep.sources.xml_parts import (
    open_document,
    read_part_pages,
    decompress_gzip,
    read_decompressed_pages,
)
from tableprep.spec import Field

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD = "record"
CORRUPT = "corrupt"
MARKUP = "markup"

Element = tuple[str, dict[str, str]]

_WHITE_SPACE = b" \t\r\n"
_PAGE_BYTES = 8 * 2**20
_SOURCE_COLUMN_TYPES = {"body": "binary", "location": "string", "part": "array<bigint>"}
_UNDECLARED_FIELDS_SCHEMA = (
    "attributes map<string, string>, children string, shape string"
)
_VALIDATION_RESULT_TYPE = pa.struct(
    {"sound": pa.bool_(), "blocks": pa.int64(), "share": pa.int64()}
)
_DECOMPRESSED_FILE_TYPE = pa.struct({"location": pa.string(), "length": pa.int64()})
_PARSE_ERRORS = (expat.ExpatError, LookupError, ValueError)

# Matches an attribute value that needs no decoding and has no control characters, which XML forbids
# or normalizes. Listing them individually, not as a range, lets Java test them in one table lookup.
_PLAIN_VALUE_PATTERN = '[^"<&{}]*+'.format(
    "".join(rf"\x{code:02x}" for code in range(0x20))
)
_NON_CHARACTERS = ("\ufffe", "\uffff")


def parse_document_entries(
    documents_df: DataFrame,
    fields: Sequence[Field] | None = None,
    row_tag: str = "row",
    encoding: str | None = None,
) -> DataFrame:
    """Parse the ``body`` column, which holds one whole XML document per row, as string or binary.

    A well-formed document produces one markup entry, so that it is tracked even if it is empty,
    and one record per element named ``row_tag``. A malformed document produces one corrupt entry
    and no records, not even those preceding the error. No shuffle is required.

    Binary input may be gzip or bzip2, and is decoded with the document's declared encoding unless
    ``encoding`` overrides it. If a ``location`` column has a URI, the task instead streams the
    document from there one page at a time, so memory use is independent of document size. If
    :func:`split_documents` has added a ``part``, only that split is read.
    """
    if isinstance(documents_df.schema["body"].dataType, StringType):
        encoding = "utf-8"
    missing = {
        name: dtype
        for name, dtype in _SOURCE_COLUMN_TYPES.items()
        if name not in documents_df.columns
    }
    documents_df = documents_df.withColumns(
        {n: F.lit(None).cast(dtype) for n, dtype in missing.items()}
    )
    passthrough = [
        field for field in documents_df.schema if field.name not in _SOURCE_COLUMN_TYPES
    ]
    record_type = _record_type(fields)
    schema = StructType([*passthrough]).add("kind", "string").add("problem", "string")
    parse = partial(
        _parse_documents, to_arrow_type(record_type), fields is None, row_tag, encoding
    )
    entries_df = documents_df.select(
        F.col("body").cast("binary"),
        "location",
        "part",
        *cols(field.name for field in passthrough),
    ).mapInArrow(parse, schema.add("record", record_type))
    if fields is None:
        return entries_df.select("*", "record.*").drop("record")
    raw_columns = {field.raw: F.col("record")[field.attribute] for field in fields}
    return entries_df.withColumns(raw_columns).drop("record")


def split_documents(
    files_df: DataFrame, part_bytes: int, row_tag: str, encoding: str | None
) -> DataFrame:
    """Split documents, given as ``file``, ``location`` and ``length`` columns, across tasks.

    Each output row has a ``part``: the byte range in which its records begin. All splits are first
    validated in parallel (see :mod:`~tableprep.sources.xml_parts`). If any split is invalid, or the
    combined partial checksums do not match the bzip2 checksum, the document falls back to a single
    row with a null ``part`` and is later validated as a whole.
    """
    spark = files_df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)

    def validate_parts(locations: pa.Array, parts: pa.Array) -> pa.Array:
        def validate_part(location: str, part: list[int]) -> tuple[bool, int, int]:
            try:
                _check_well_formed(
                    _read(None, location, part, row_tag, encoding), encoding
                )
            except _PARSE_ERRORS:
                return False, 0, 0
            with open_document(location) as file:
                return True, *(
                    partial_checksum(file, *part) if is_bzip2(file) else (0, 0)
                )

        return pa.array(
            map(validate_part, locations.to_pylist(), parts.to_pylist()),
            _VALIDATION_RESULT_TYPE,
        )

    start = F.col("start")
    length = F.col("length")
    num_blocks = F.col("checked.blocks")
    offsets = F.explode(F.sequence(F.lit(0), length - 1, F.lit(part_bytes))).alias(
        "start"
    )
    parts_df = (
        _decompress_large_documents(files_df, num_partitions)
        .select("*", offsets)
        .repartition(num_partitions)
    )
    parts_df = parts_df.withColumn("part", F.array(start, start + part_bytes))
    validate_udf = F.arrow_udf(
        validate_parts, from_arrow_type(_VALIDATION_RESULT_TYPE)
    ).asNondeterministic()
    parts_df = parts_df.withColumn("checked", validate_udf("location", "part"))

    file_window = Window.partitionBy("location")
    remaining_blocks = (
        F.sum(num_blocks).over(file_window.orderBy(start.desc())) - num_blocks
    )
    parts_df = parts_df.withColumn(
        "share", rotate_checksum(F.col("checked.share"), remaining_blocks)
    )
    is_valid = F.bool_and("checked.sound").over(file_window) & (
        F.bit_xor("share").over(file_window) == 0
    )
    parts_df = parts_df.withColumn("sound", is_valid)
    part = F.when(F.col("sound"), F.col("part")).alias("part")
    return (
        parts_df.where("sound OR start = 0")
        .select("file", "location", part)
        .repartition(num_partitions)
    )


def parse_line_entries(
    lines_df: DataFrame, fields: Sequence[Field] | None = None, row_tag: str = "row"
) -> DataFrame:
    """Parse the ``line_text`` column into exactly one entry per line.

    A line without ``<row`` is markup. Any other line is a record if, ignoring surrounding
    whitespace, it is exactly one well-formed row element, and corrupt otherwise. ``line_text`` is
    replaced by ``corrupt_text``, which is populated for corrupt lines only.

    Nearly all lines of a dump list the known attributes in order with values that need no decoding.
    These take a fast path, where one regular expression validates and splits the line in the JVM.
    Only the remaining lines fall back to expat.
    """
    line = F.col("line_text")
    record_type = _record_type(fields)
    result_type = StructType().add("record", record_type).add("problem", "string")
    parse_udf = F.arrow_udf(
        _make_line_parser(to_arrow_type(result_type), fields is None, row_tag),
        result_type,
    )

    plain_values = F.col("_plain")
    parsed = F.col("_parsed")
    is_candidate = line.contains(f"<{row_tag}")
    entries_df = _with_plain_parts(lines_df, fields or (), row_tag)
    fallback_line = F.when(is_candidate & plain_values.isNull(), line.cast("binary"))
    entries_df = entries_df.withColumn(
        "_parsed", parse_udf.asNondeterministic()(fallback_line)
    )

    is_corrupt = parsed["problem"].isNotNull()
    columns = {
        "kind": F.when(is_corrupt, CORRUPT)
        .when(is_candidate, RECORD)
        .otherwise(MARKUP),
        "problem": parsed["problem"],
        "corrupt_text": F.when(is_corrupt, line),
    }
    if fields is None:
        columns |= {name: parsed["record"][name] for name in record_type.names}
    for index, field in enumerate(fields or ()):
        value = F.when(
            plain_values[index] != "", F.substring(plain_values[index], 2, 2**31 - 1)
        )
        columns[field.raw] = F.coalesce(value, parsed["record"][field.attribute])
    return entries_df.withColumns(columns).drop("line_text", "_plain", "_parsed")


def _decompress_large_documents(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Decompress gzip documents large enough to cause task skew into the scratch directory.

    If there are enough documents to keep every core busy, they are read in place.
    """
    spark = files_df.sparkSession
    output_dir = quote(
        qualify_path(spark, new_scratch_path(spark, "unpacked")), safe=":/@[]"
    )

    def decompress(locations: pa.Array) -> pa.Array:
        results = (
            uri and decompress_gzip(uri, output_dir, _PAGE_BYTES)
            for uri in locations.to_pylist()
        )
        return pa.array(results, _DECOMPRESSED_FILE_TYPE)

    bytes_per_core = files_df.agg(
        F.sum("length") / spark.sparkContext.defaultParallelism
    ).scalar()
    large_file_uri = F.when(F.col("length") > bytes_per_core, F.col("location"))
    decompressed = F.arrow_udf(
        decompress, from_arrow_type(_DECOMPRESSED_FILE_TYPE)
    ).asNondeterministic()(large_file_uri)
    decompressed_df = files_df.repartition(num_partitions).withColumn(
        "copy", decompressed
    )
    updated_columns = {
        name: F.coalesce(f"copy.{name}", name) for name in ("location", "length")
    }
    return materialize(decompressed_df.withColumns(updated_columns).drop("copy"))


def _record_type(fields: Sequence[Field] | None) -> StructType:
    if fields is None:
        return StructType.fromDDL(_UNDECLARED_FIELDS_SCHEMA)
    return StructType([StructField(field.attribute, StringType()) for field in fields])


def _with_plain_parts(
    lines_df: DataFrame, fields: Sequence[Field], row_tag: str
) -> DataFrame:
    """Add ``_plain``: one value per field, or null if the line cannot take the regex fast path.

    Each value keeps its opening quote to distinguish an empty attribute from a missing one.
    """
    if not fields:
        return lines_df.withColumn("_plain", F.lit(None).cast("array<string>"))
    attributes = "".join(
        f'(?: {re.escape(f.attribute)}=("{_PLAIN_VALUE_PATTERN})")?+' for f in fields
    )
    pattern = rf"^[ \t]*+<{re.escape(row_tag)}{attributes} ?/>[ \t\r]*+\z"
    replacement = "<".join(f"${index + 1}" for index in range(len(fields)))

    line = F.col("line_text")
    joined_values = F.col("_plain")
    is_plain = F.is_valid_utf8(line) & (joined_values != line)
    for character in _NON_CHARACTERS:
        is_plain &= ~joined_values.contains(character)
    # Store the match in its own column so that Spark does not re-evaluate the regex for each use.
    matched_df = lines_df.withColumn(
        "_plain", F.regexp_replace(line, pattern, replacement)
    )
    return matched_df.withColumn(
        "_plain", F.when(is_plain, F.split(joined_values, "<"))
    )


def _read(
    body: bytes | None,
    location: str | None,
    part: list[int] | None,
    row_tag: str,
    encoding: str | None,
) -> Iterator[bytes]:
    """Yield the bytes of a document, or of one of its splits, one page at a time."""
    with (
        io.BytesIO(body or b"") if location is None else open_document(location)
    ) as file:
        if part:
            yield from read_part_pages(file, *part, row_tag, encoding, _PAGE_BYTES)
        else:
            yield from read_decompressed_pages(file, _PAGE_BYTES)


def _iter_element_pages(
    content: Iterable[bytes], encoding: str | None
) -> Iterator[list[Element]]:
    """Yield the ``(name, attributes)`` of every element, in one list per page of the document."""
    parser, elements = expat.ParserCreate(encoding), []
    parser.StartElementHandler = lambda *element: elements.append(element)
    for page in content:
        parser.Parse(page, False)
        yield elements
        elements = []
    parser.Parse(b"", True)
    yield elements


def _iter_attribute_pages(
    content: Iterable[bytes], encoding: str | None, row_tag: str
) -> Iterator[list[dict]]:
    for elements in _iter_element_pages(content, encoding):
        yield [attributes for name, attributes in elements if name == row_tag]


def _check_well_formed(content: Iterable[bytes], encoding: str | None) -> None:
    """Raise if the document is malformed. This pass is fast because it registers no handlers."""
    parser = expat.ParserCreate(encoding)
    for page in content:
        parser.Parse(page, False)
    parser.Parse(b"", True)


def _parse_documents(
    record_type: pa.DataType,
    nested: bool,
    row_tag: str,
    encoding: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parse = record_pages if nested else _iter_attribute_pages
    for batch in batches:
        passthrough = batch.drop_columns(list(_SOURCE_COLUMN_TYPES))
        names = [*passthrough.schema.names, "kind", "problem", "attributes"]

        def build_batch(
            row_index: int, kind: str, problem: str | None, records: list
        ) -> pa.RecordBatch:
            size = len(records)
            columns = [
                pa.repeat(column[row_index], size) for column in passthrough.columns
            ]
            columns += [
                pa.repeat(pa.scalar(text, pa.string()), size)
                for text in (kind, problem)
            ]
            return pa.record_batch([*columns, pa.array(records, record_type)], names)

        for row_index, source in enumerate(
            zip(*[batch[name] for name in _SOURCE_COLUMN_TYPES])
        ):
            body, location, part = (value.as_py() for value in source)
            read_pages = partial(_read, body, location, part, row_tag, encoding)
            parsed_pages = parse(read_pages(), encoding, row_tag)
            # Detect corruption before emitting any record. Splits are already validated, short
            # documents are parsed eagerly, and long ones are validated first, then parsed by page.
            try:
                if part is None:
                    pages = read_pages()
                    first_pages = list(islice(pages, 2))
                    if len(first_pages) < 2:
                        parsed_pages = list(parse(first_pages, encoding, row_tag))
                    else:
                        _check_well_formed(chain(first_pages, pages), encoding)
            except _PARSE_ERRORS as error:
                yield build_batch(row_index, CORRUPT, str(error), [None])
                continue
            if part is None or part[0] == 0:
                yield build_batch(row_index, MARKUP, None, [None])
            for records in filter(None, parsed_pages):
                yield build_batch(row_index, RECORD, None, records)


def _make_line_parser(result_type: pa.DataType, nested: bool, row_tag: str):
    tag_prefix = f"<{row_tag}".encode()

    def parse_line(line: bytes) -> dict:
        element = line.strip(_WHITE_SPACE)
        if not element.startswith(tag_prefix):
            return {"problem": "other markup before the record"}
        try:
            (name, attributes), *descendants = chain(
                *_iter_element_pages([element], "utf-8")
            )
        except expat.ExpatError as error:
            return {"problem": str(error)}
        if name != row_tag or element.endswith((b"-->", b"?>")):
            return {"problem": "other markup beside the record"}
        if any(tag == row_tag for tag, _ in descendants):
            return {"problem": "another record inside the record"}
        if nested and not element.endswith(b"/>"):
            return {"record": next(chain(*record_pages([element], "utf-8", row_tag)))}
        return {"record": {"attributes": attributes} if nested else attributes}

    def parse_lines(lines: pa.Array) -> pa.Array:
        results = pa.array(
            [parse_line(line) for line in lines.drop_null().to_pylist()], result_type
        )
        non_null_mask = lines.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(non_null_mask.cumsum() - 1, mask=~non_null_mask))

    return parse_lines
