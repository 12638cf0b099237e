"""Tests for splitting compressed documents. All XML, valid or corrupt, is synthetic."""

import bz2
import gzip
import io
import random
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableprep.badges import BADGES
from tableprep.sources import bzip2_blocks, xml
from tableprep.sources.xml_parts import read_part_pages, decompress_gzip
from tests.support import to_multiset, build_xml_document, element, write_files

RECORDS, PART_BYTES = 4000, 30_000
_rng = random.Random(0)
XML_BYTES = build_xml_document(
    *(element(n, name=_rng.randbytes(24).hex()) for n in range(RECORDS))
).encode()
BZIP2_BYTES = bz2.compress(XML_BYTES, compresslevel=1)


def compress_multistream(data: bytes, chunk_size: int) -> bytes:
    return b"".join(
        bz2.compress(data[offset : offset + chunk_size], 1)
        for offset in range(0, len(data), chunk_size)
    )


def corrupt_at(data: bytes, position: int) -> bytes:
    corrupted = bytearray(data)
    corrupted[position] ^= 1
    return bytes(corrupted)


def with_file_basename(df):
    return df.withColumn("file", F.substring_index("file", "/", -1))


@pytest.mark.parametrize("search_bytes", [13, 2**20])
def test_finds_unaligned_blocks_from_any_byte_offset(monkeypatch, search_bytes):
    monkeypatch.setattr(bzip2_blocks, "_SEARCH_BYTES", search_bytes)
    file = io.BytesIO(BZIP2_BYTES + bz2.compress(b"") + bz2.compress(b"more"))
    blocks = list(bzip2_blocks.iter_blocks(file, 0))
    assert (
        len(blocks) > 5
        and b"".join(content for _, content in blocks) == XML_BYTES + b"more"
    )
    position = blocks[4][0]
    assert list(bzip2_blocks.iter_blocks(file, position)) == blocks[4:]
    assert list(bzip2_blocks.iter_blocks(file, position + 1)) == blocks[5:]


@settings(max_examples=60, deadline=None)
@given(
    lengths=st.lists(st.integers(0, 90), min_size=1, max_size=8),
    block=st.integers(3, 80),
    part=st.integers(60, 900),
)
def test_reads_each_record_once_for_any_block_and_part_size(lengths, block, part):
    records = (
        f'<row Id="{n}" Name="{"x" * length}"/>' for n, length in enumerate(lengths)
    )
    compressed = compress_multistream(build_xml_document(*records).encode(), block)
    ids = []
    for start in range(0, len(compressed), part):
        pages = read_part_pages(
            io.BytesIO(compressed), start, start + part, "row", None, 50
        )
        ids += [int(row.get("Id")) for row in ElementTree.fromstring(b"".join(pages))]
    assert ids == list(range(len(lengths)))


def test_split_bzip2_read_matches_whole_file_read(spark, tmp_path):
    splittable = {"one": BZIP2_BYTES, "many": compress_multistream(XML_BYTES, 11_000)}
    commented = XML_BYTES.replace(
        b"</badges>", b"<!--" + XML_BYTES.replace(b"-", b"") + b"--></badges>"
    )
    unsplittable = {
        "commented": bz2.compress(commented, 1),
        "padded": BZIP2_BYTES + bytes(9),
    }
    corrupt = {
        "block": corrupt_at(BZIP2_BYTES, len(BZIP2_BYTES) // 2),
        "head": corrupt_at(BZIP2_BYTES, 50),
        "checksum": corrupt_at(BZIP2_BYTES, -2),
        "cut": BZIP2_BYTES[:-3],
        "unclosed": bz2.compress(XML_BYTES[:-1], 1),
    }
    input_dir = write_files(tmp_path, splittable | unsplittable | corrupt)
    dump = xml.XmlDump(input_dir, part_bytes=PART_BYTES)
    loaded = dump.read(spark)

    part_counts = to_multiset(
        with_file_basename(loaded).filter("part IS NOT NULL").select("file")
    )
    assert part_counts == {
        (name,): -(-len(data) // PART_BYTES) for name, data in splittable.items()
    }
    entries = to_multiset(with_file_basename(dump.parse(loaded, BADGES.fields)))
    assert entries == to_multiset(
        with_file_basename(xml.XmlDump(input_dir).entries(spark, BADGES.fields))
    )
    assert {file for file, kind, *_ in entries if kind == xml.CORRUPT} == corrupt.keys()
    assert sum(kind == xml.RECORD for _, kind, *_ in entries) == 4 * RECORDS


def test_oversized_gzip_is_decompressed_once_then_split(spark, tmp_path):
    compressed = gzip.compress(XML_BYTES)
    dump = xml.XmlDump(
        write_files(tmp_path, {"sound": compressed}), part_bytes=PART_BYTES
    )
    loaded = dump.read(spark)
    if spark.sparkContext.defaultParallelism > 1:
        assert loaded.filter("part IS NOT NULL").count() == -(
            -len(XML_BYTES) // PART_BYTES
        )
    records = with_file_basename(xml.records(dump.parse(loaded, BADGES.fields)))
    assert to_multiset(records.select("file", "_id")) == to_multiset(
        ("sound", str(n)) for n in range(RECORDS)
    )


def test_decompress_gzip_skips_invalid_input_and_never_overwrites(tmp_path):
    compressed = gzip.compress(XML_BYTES)
    output_uri = (tmp_path / "a copy").as_uri()
    invalid_files = {"plain": XML_BYTES, "empty": gzip.compress(b"")}
    invalid_files |= {"cut": compressed[:-1], "checksum": corrupt_at(compressed, -6)}
    write_files(tmp_path, {"sound": compressed} | invalid_files)
    assert not any(
        decompress_gzip((tmp_path / name).as_uri(), output_uri, 2**16)
        for name in invalid_files
    )
    valid_uri = (tmp_path / "sound").as_uri()
    assert decompress_gzip(valid_uri, "unknown://store/folder", 2**16) is None
    copies = dict(decompress_gzip(valid_uri, output_uri, 2**16) for _ in range(2))
    assert list(copies.values()) == [len(XML_BYTES)] * 2
