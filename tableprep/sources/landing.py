"""Write archived deliveries back out as landing files, so that file-based jobs can run on them."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col
from tableprep.functions.times import to_micros
from tableprep.sources import filesystem
from tableprep.sources.xml import LABELLED_LINES, XmlDump

_PORTABLE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"
_BYTE_ORDER_MARK = "\ufeff"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def land_documents(documents: DataFrame, folder: str, named: bool = True) -> XmlDump:
    """Write each row's ``body`` to a separate file, identified by the unique integer ``file``.

    Every file ends with a newline, so Spark does not skip those with an empty body. Preserving
    names requires one partition directory per file; set ``named`` to False to avoid that cost.
    """
    df = documents.select(*([F.col("file").cast("bigint")] if named else []), "body")
    scheme, path = filesystem.qualify_path(df.sparkSession, folder).split(":", 1)
    if scheme == "file" and not filesystem.exists(df.sparkSession, folder):
        _write_to_mounted_disk(df, path, named)
    elif named:
        df.write.partitionBy("file").text(folder)
    else:
        df.write.option("maxRecordsPerFile", 1).text(folder)
    return XmlDump(folder, encoding="utf-8")


def _write_to_mounted_disk(df: DataFrame, folder: str, named: bool) -> None:
    """Write files directly from each task into its own hidden staging directory.

    On a mounted disk, Hadoop may spawn a process for every file, checksum and directory, and it
    commits them serially. Here a single rename commits a task's files, and output from failed
    attempts stays hidden.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4().hex
        staging_dir = Path(folder, f"_{attempt_id}")
        staging_dir.mkdir()
        for index, row in enumerate(
            row for batch in batches for row in batch.to_pylist()
        ):
            parent = staging_dir / f"file={row['file']}" if named else staging_dir
            parent.mkdir(exist_ok=True)
            (parent / f"{index}.txt").write_bytes((row["body"] or b"") + b"\n")
        yield pa.record_batch({"attempt": [attempt_id]})

    spark = df.sparkSession
    filesystem.make_folder(spark, f"file:{folder}")
    df = df.withColumn("body", F.col("body").cast("binary"))
    if named:
        df = df.withColumn(
            "file",
            F.coalesce(F.col("file").cast("string"), F.lit(_HIVE_DEFAULT_PARTITION)),
        )
    for (attempt_id,) in df.mapInArrow(write_partition, "attempt string").collect():
        filesystem.rename(
            spark, f"file:{folder}/_{attempt_id}", f"file:{folder}/{attempt_id}"
        )


def land_lines(lines: DataFrame, folder: str) -> XmlDump:
    """Append each ``line_text`` under its ``file_name``, writing one part file per task and name.

    Not every file name is a valid directory name, and the reader strips a byte-order mark at the
    start of a part file. Affected lines are prefixed with their file name, so that all lines
    round-trip unchanged.
    """
    file_name = F.col("file_name")
    line = F.col("line_text")
    is_safe = file_name.rlike(_PORTABLE_NAME_PATTERN) & ~line.startswith(
        _BYTE_ORDER_MARK
    )
    prefixed_line = F.concat(F.url_encode(file_name), F.lit(" "), line)
    output_df = lines.select(
        F.when(is_safe, file_name).otherwise(LABELLED_LINES).alias("file"),
        F.when(is_safe, line).otherwise(prefixed_line).alias("line_text"),
        "line_id",
    )
    output_df = output_df.sortWithinPartitions("file", "line_id").drop("line_id")
    output_df.write.mode("append").partitionBy("file").text(folder)
    return XmlDump(folder, layout="lines")


def deliveries(df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a Parquet table into ``num_batches`` batches to replay it as a stream.

    Rows are hashed by file name and row index, so the replay is deterministic, while duplicate
    messages and successive versions of a record can arrive in different batches and out of order.
    """
    batch_id = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_batches)
    )
    for index in range(num_batches):
        yield df.filter(batch_id == index)


def split_into_deliveries(
    df: DataFrame, num_batches: int, time_column: str
) -> Iterator[DataFrame]:
    """Split a table into ``num_batches`` roughly equal batches by ascending ``time_column``."""
    micros = to_micros(col(time_column))
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    (upper_bounds,) = df.agg(F.percentile_approx(micros, quantiles)).first()
    bounds_exceeded = (
        F.when(micros > bound, 1).otherwise(0) for bound in (upper_bounds or [])[:-1]
    )
    batch_id = sum(bounds_exceeded, F.lit(0))
    for index in range(num_batches):
        yield df.filter(batch_id == index)
