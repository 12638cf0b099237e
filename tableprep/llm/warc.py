"""Write pages as WARC files and read them back, recovering valid records from corrupt files.

Archives are written with Spark's built-in writer, so failed or retried tasks leave no partial
files behind. They are read in parallel, one task per file, and may be of any size.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableprep.functions.columns import col
from tableprep.llm import paged_bytes, warc_format
from tableprep.llm.frames import text_or_empty, unwrap_row, wrap_row
from tableprep.operators.joins import lookup
from tableprep.sources import filesystem
from tableprep.sources.scratch import materialize, temporary_tables
from tableprep.sources.xml_parts import open_document

_ENTRY_SCHEMA = (
    "file string, start bigint, end bigint, damage string, record_type string, record_id string, "
    "page_id bigint, url string, date string, refers_to_record string, payload_bytes bigint, "
    "payload_digest string, payload binary"
)
# Non-alphanumeric characters that RFC 3986 allows in a URL.
_URL_SAFE_CHARS = "-._~:/?#[]@!$&'()*+,;=%"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ROWS_PER_BATCH, _BYTES_PER_BATCH = 256, 16 << 20
MAX_IN_MEMORY_BYTES = 128 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
    date: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in the new directory ``path``.

    The payload is the UTF-8 encoded page, or empty if the page is null. Identical payloads of at
    least ``least_revisit_bytes`` are deduplicated: the row with the highest key becomes a response
    and the others become revisits of it. Rows tied for that key are all responses, and null keys
    sort lowest. The key is stored in the ``WARC-Page-ID`` field. Characters not allowed in a URL are
    percent-encoded, and a null URL becomes ``about:blank``. ``date`` is the capture time and
    defaults to now.
    """
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.col("payload")
    capture = F.struct("page_id", "url")
    rows = pages.select(
        col(key).cast("bigint").alias("page_id"),
        F.coalesce(F.make_valid_utf8(col(url)), F.lit("about:blank")).alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2(payload, 256)))

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                lines = [
                    _strip_trailing_zero(_build_page_record(date=timestamp, **row))
                    for row in chunk
                ]
                yield pa.record_batch({"value": pa.array(lines, pa.binary())})

    with temporary_tables(pages.sparkSession) as materialize_temp:
        groups = rows.where(F.length(payload) >= least_revisit_bytes).groupBy("content")
        payload_stats = groups.agg(
            F.max(capture).alias("first"), F.count("*").alias("copies")
        )
        originals = payload_stats.where("copies > 1").select(
            "content",
            F.col("first.page_id").alias("original_id"),
            F.col("first.url").alias("original_url"),
        )
        records = lookup(rows, materialize_temp(originals), ["content"]).drop("content")
        lines = records.mapInArrow(encode_records, "value binary").select(
            F.col("value").cast("string")
        )
        lines.write.option("maxRecordsPerFile", records_per_file).text(
            path, "none", lineSep="\0"
        )
    filesystem.change_suffix(pages.sparkSession, path, ".txt", ".warc.gz")


def scan_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    loaded_bytes: int = MAX_IN_MEMORY_BYTES,
) -> DataFrame:
    """Return one row per record or quarantined gap in the plain or gzipped WARC files at ``path``.

    Every row has its ``file`` and a byte range from ``start`` to ``end``. Gaps otherwise set only
    ``damage``, which names the failed check. Records have a null ``damage`` and include ``payload``
    unless ``payloads`` is false; for a revisit's payload size and digest, see :func:`resolve_revisits`.

    Spark loads files of up to ``loaded_bytes`` from any storage it supports. Larger files are read in
    pages through Arrow file systems (mounted disks, HDFS, S3, GCS and Azure), with identical results.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file, location, content in zip(*batch.columns):
                for scanned in _scan_file(location.as_py(), content.as_py()):
                    yield _build_entry(file.as_py(), scanned, payloads)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_entries(iter_entries(batches)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    files = spark.read.format("binaryFile").load(path)
    location = F.col("_metadata.file_path")
    is_small = F.col("length") <= loaded_bytes
    small_files = files.where(is_small).select("path", location, "content")
    large_files = files.where(~is_small).select(
        "path", location, F.lit(None).cast("binary")
    )
    return small_files.union(large_files).mapInArrow(scan_partition, schema)


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    loaded_bytes: int = MAX_IN_MEMORY_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the recoverable records and the gap log from a single :func:`scan_archives` pass."""
    entries = materialize(scan_archives(spark, path, payloads, loaded_bytes))
    is_corrupt = F.col("damage").isNotNull()
    gaps = entries.where(is_corrupt).select("file", "start", "end", "damage")
    return entries.where(~is_corrupt).drop("damage"), gaps


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload_bytes`` from its response and add that page id as ``refers_to``.

    Both stay null if the response is missing or its digest does not match the revisit's.
    """
    is_revisit = F.col("record_type") == "revisit"
    referenced_keys = (
        records.where(is_revisit)
        .select(_revisit_join_key("refers_to_record"))
        .distinct()
    )
    by_reference = records.where(~is_revisit).groupBy(_revisit_join_key("record_id"))
    responses = by_reference.agg(
        F.max("page_id").alias("page"), F.max("payload_bytes").alias("size")
    )
    responses = materialize(
        responses.join(referenced_keys.hint("merge"), "reference", "left_semi")
    )
    rows = wrap_row(records, reference=_revisit_join_key("refers_to_record"))
    return unwrap_row(
        lookup(rows, responses, ["reference"]),
        payload_bytes=F.coalesce("row.payload_bytes", "size"),
        refers_to=F.col("page"),
    )


def _revisit_join_key(record_id_column: str) -> Column:
    return F.concat(F.col(record_id_column), F.col("payload_digest")).alias("reference")


def _build_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
    date: str,
) -> bytes:
    digest = warc_format.sha1_base32(payload)

    def make_record_id(page_key: int | None, page_url: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key} {date} {digest} {page_url}')}>"

    is_revisit = original_id is not None and page_id != original_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original_id, original_url)
        fields["WARC-Refers-To-Target-URI"] = quote(original_url, _URL_SAFE_CHARS)
        fields["WARC-Refers-To-Date"] = date
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    return warc_format.gzip_member(warc_format.serialize_record(fields, block))


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as the line separator.

    This is the most significant byte of the uncompressed size. It is nonzero from 16 MiB upwards,
    so an empty member is then appended to supply the zero.
    """
    return (member + warc_format.gzip_member(b"") if member[-1] else member)[:-1]


def _scan_file(
    location: str, content: bytes | None
) -> Iterator[warc_format.Record | warc_format.Gap]:
    if content is not None:
        yield from warc_format.scan(content)
    else:
        with open_document(location) as file:
            yield from warc_format.scan(paged_bytes.from_file(file))


def _batch_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch entries by row count and total payload size to limit memory use."""
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += len(entry.get("payload") or b"")
        if len(batch) == _ROWS_PER_BATCH or batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _build_entry(
    file: str, scanned: warc_format.Record | warc_format.Gap, with_payload: bool
) -> dict:
    location = {"file": file, "start": scanned.start, "end": scanned.end}
    if isinstance(scanned, warc_format.Gap):
        return {**location, "damage": scanned.reason}
    fields = scanned.fields
    is_revisit = scanned.fields["warc-type"] == "revisit"
    declared_digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    return {
        **location,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_long(fields.get("warc-page-id", "")),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to") if is_revisit else None,
        "payload_bytes": None if is_revisit else len(scanned.payload),
        "payload_digest": (
            declared_digest if is_revisit else warc_format.sha1_base32(scanned.payload)
        ),
        "payload": scanned.payload if with_payload and not is_revisit else None,
    }


def _parse_long(text: str) -> int | None:
    digits = text.removeprefix("-")
    is_number = digits.isascii() and digits.isdigit() and len(digits) < 20
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None
