"""Read record-oriented XML dumps: one element per record, one attribute per column."""

import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.streaming import DataStreamReader

from tableprep.functions.columns import make_unique_name
from tableprep.functions.convert import convert
from tableprep.operators.discovery import infer_attributes
from tableprep.sources.filesystem import source_bytes
from tableprep.sources.scratch import Materializer, materialize
from tableprep.sources.settings import session_settings
from tableprep.sources.xml_nesting import infer_child_columns
from tableprep.sources.xml_parsing import (
    CORRUPT,
    MARKUP,
    RECORD,
    parse_document_entries,
    split_documents,
    parse_line_entries,
)
from tableprep.spec import Field

__all__ = [
    "CORRUPT",
    "LABELLED_LINES",
    "MARKUP",
    "RECORD",
    "XmlDump",
    "as_table",
    "inferred_columns",
    "read_xml",
    "records",
    "rejects",
]

LABELLED_LINES = "~"

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "16k",
}


@dataclass(frozen=True)
class XmlDump:
    """The location and layout of an XML dump.

    Attributes:
        path: A file, directory or glob pattern. Uncompressed, gzip and bzip2 files may be mixed.
            Compression is detected by content for documents and by file extension for lines.
        layout: With ``documents``, each file is validated as a whole, regardless of size and line
            breaks. With ``lines``, each record is on its own line, and a corrupt line does not
            affect other records.
        row_tag: The name of the record element.
        encoding: Overrides the encoding declared by the documents. Lines are always UTF-8.
        part_bytes: The split size. Larger documents are not loaded whole; tasks stream splits of
            this size through Arrow's file systems (mounted disks, HDFS, S3, GCS and Azure). For
            bzip2 this is the compressed size; gzip is first decompressed to the scratch directory.

    A file is identified by its path, unless it is in a ``file=<name>`` directory. It then takes
    that name, so a large line-delimited file can be delivered in several parts. In the ``file=~``
    directory, each line is prefixed with its URL-encoded file name and a space.
    """

    path: str
    layout: Literal["documents", "lines"] = "documents"
    row_tag: str = "row"
    encoding: str | None = None
    part_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.layout not in ("documents", "lines"):
            raise ValueError("layout must be 'documents' or 'lines'")

    def load(
        self,
        reader: DataFrameReader | DataStreamReader,
        paths: Sequence[str] | None = None,
    ) -> DataFrame:
        """Load the unparsed dump, or only the files at ``paths``, as a batch or a stream.

        The result has ``file`` and either ``line_text`` or a document's ``body`` or ``location``.
        """
        source = (
            self.path
            if paths is None
            else [_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in paths]
        )
        if self.layout == "lines":
            lines_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(
                source
            )
            line = F.col("value")
            is_labelled = _file_name_column() == LABELLED_LINES
            label = F.substring_index(line, " ", 1)
            payload = F.substr(line, F.length(label) + 2)
            return lines_df.select(
                F.when(is_labelled, F.url_decode(label))
                .otherwise(_file_name_column())
                .alias("file"),
                F.when(is_labelled, payload).otherwise(line).alias("line_text"),
            )
        files_df = _read_binary_files(reader, source)
        file_name = _file_name_column().alias("file")
        is_large = F.col("length") > self.part_bytes
        small_df = files_df.filter(~is_large).select(
            file_name, F.col("content").alias("body")
        )
        location = F.col("_metadata.file_path").alias("location")
        large_df = files_df.filter(is_large).select(file_name, location, "length")
        if not large_df.isStreaming:
            if source_bytes(files_df) <= self.part_bytes or not large_df.count():
                return small_df
            large_df = split_documents(
                large_df, self.part_bytes, self.row_tag, self.encoding
            )
        return small_df.unionByName(large_df.drop("length"), allowMissingColumns=True)

    def read(
        self, spark: SparkSession, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Call :meth:`load` with a batch reader."""
        with _limit_listing_parallelism(spark):
            return self.load(spark.read, paths)

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the ``file`` name, ``path`` and ``length`` of each file without opening it."""
        with _limit_listing_parallelism(spark):
            files_df = _read_binary_files(spark.read, self.path)
        return files_df.select(_file_name_column().alias("file"), "path", "length")

    def parse(
        self, raw_df: DataFrame, fields: Sequence[Field] | None = None
    ) -> DataFrame:
        """Parse :meth:`load` output into entries (see :mod:`~tableprep.sources.xml_parsing`)."""
        if self.layout == "lines":
            return parse_line_entries(raw_df, fields, self.row_tag)
        return parse_document_entries(raw_df, fields, self.row_tag, self.encoding)

    def entries(
        self, spark: SparkSession, fields: Sequence[Field] | None = None
    ) -> DataFrame:
        return self.parse(self.read(spark), fields)

    def written(
        self, entries_df: DataFrame, keep: Materializer = materialize
    ) -> DataFrame:
        """Materialize this dump's entries with ``keep``, balancing the work across tasks.

        Spark's default partition size assumes data is cheap to read. Compressed documents expand
        to many times their size, so a few tasks would parse for minutes while other cores sit idle.
        The default 4 MB file open cost would also create a task for every few small documents.
        """
        spark = entries_df.sparkSession
        if self.layout == "lines":
            return keep(entries_df)
        split_conf = {
            key: spark.conf.get(key, size) for key, size in _FILE_SPLIT_SETTINGS.items()
        }
        with session_settings(spark, split_conf):
            return keep(entries_df)


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, source: str | list[str]
) -> DataFrame:
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(source, recursiveFileLookup=True)


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to a few tasks per core instead of one task per directory."""
    num_tasks = spark.conf.get(
        _LISTING_PARALLELISM_KEY, str(2 * spark.sparkContext.defaultParallelism)
    )
    return session_settings(spark, {_LISTING_PARALLELISM_KEY: num_tasks})


def _file_name_column() -> Column:
    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(
        parent_dir.startswith("file="), F.substring(parent_dir, 6, 255)
    ).otherwise(path)


def records(entries_df: DataFrame) -> DataFrame:
    """Return the well-formed records as raw string columns."""
    return entries_df.filter(F.col("kind") == RECORD).drop(
        "kind", "problem", "corrupt_text"
    )


def rejects(entries_df: DataFrame) -> DataFrame:
    """Return malformed files or lines: ``file``, ``problem`` and, for lines, ``corrupt_text``."""
    columns = [
        name
        for name in ("file", "problem", "corrupt_text")
        if name in entries_df.columns
    ]
    return entries_df.filter(F.col("kind") == CORRUPT).select(*columns)


def read_xml(
    spark: SparkSession, dump: XmlDump, skip_damaged: bool = False
) -> DataFrame:
    """Read a dump with an inferred schema: ``file``, ``_``-prefixed attributes, and children.

    Columns are sorted by name, and each attribute gets a type that fits all its values. Child
    elements become nested strings (see :mod:`~tableprep.sources.xml_nesting`). Whitespace in text
    is preserved. A corrupt file or line, including a file truncated between two records, raises
    an error unless ``skip_damaged`` is set. The dump is parsed once.
    """
    entries_df = dump.written(dump.entries(spark))
    if not skip_damaged and (first_reject := rejects(entries_df).first()):
        raise ValueError(f"{first_reject.file} is damaged: {first_reject.problem}")
    records_df = records(entries_df)
    return as_table(records_df, inferred_columns(records_df))


def as_table(
    records_df: DataFrame, attributes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand records into one column per attribute and child element name.

    ``records_df`` should be materialized and parsed without fields. Attributes are strings unless
    ``attributes`` supplies their columns. Names that differ only in case get underscores appended.
    """
    if attributes is None:
        names = (
            records_df.select(F.explode(F.map_keys("attributes"))).distinct().collect()
        )
        attributes = {name: F.col("attributes")[name] for (name,) in sorted(names)}
    columns, column_names = [], ["file"]
    attribute_columns = [(f"_{name}", value) for name, value in attributes.items()]
    for name, value in attribute_columns + infer_child_columns(records_df):
        column_names.append(make_unique_name(name, column_names))
        columns.append(value)
    return records_df.select("file", *columns).toDF(*column_names)


def inferred_columns(records_df: DataFrame) -> dict[str, Column]:
    """Convert each attribute of records parsed without fields to its inferred type."""
    types = sorted(
        infer_attributes(records_df).select("attribute", "inferred_type").collect()
    )
    return {
        name: convert(F.col("attributes")[name], StringType(), dtype)
        for name, dtype in types
    }
