"""Split a large XML document into parts that can be parsed independently.

A part spans from one candidate record start tag to another. It is parsed wrapped in the document's
header and the matching closing tags. If a split point falls inside a comment or another element,
the preceding part is malformed. So if every part is well-formed, every split point is a record
boundary and the document is well-formed too; otherwise, the document must be validated as a whole.

A bzip2 document is split in place on block boundaries. Gzip is not splittable, so a single task
decompresses the document before it is split, which is many times faster than parsing it.
"""

import bz2
import gzip
import io
import re
import string
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from xml.parsers import expat

from pyarrow import fs
from pyspark import cloudpickle

from tableprep.sources.bzip2_blocks import iter_blocks, is_bzip2

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEARCH_BYTES = 2**16
# Magic bytes for gzip and bzip2, and Python's error message for corrupt bzip2 data.
_GZIP, _BZIP2 = b"\x1f\x8b\x08", b"BZh"
_CORRUPT_BZIP2_MESSAGE = "Invalid data stream"
_OPENERS = {_GZIP: gzip.open, _BZIP2: bz2.open}


class NotSplittableError(ValueError):
    """The document has no header before its records that can be prepended to each part."""


def open_document(uri: str) -> BinaryIO:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def read_pages(file: BinaryIO, start: int, end: int, page_size: int) -> Iterator[bytes]:
    """Yield the byte range ``[start, end)`` in pages of at most ``page_size`` bytes."""
    for offset in range(start, end, page_size):
        file.seek(offset)
        yield file.read(min(page_size, end - offset))


def read_decompressed_pages(file: BinaryIO, page_size: int) -> Iterator[bytes]:
    """Yield the whole file in pages, decompressing gzip or bzip2 regardless of the file extension.

    Corrupt content raises ``ValueError``. Storage failures propagate as ``OSError``, so that the
    task is retried instead of the file being rejected.
    """
    opener = _OPENERS.get(file.read(3))
    file.seek(0)
    stream = opener(file) if opener else file
    with _translate_corruption_errors():
        while page := stream.read(page_size):
            yield page


def decompress_gzip(
    uri: str, output_dir: str, page_size: int
) -> tuple[str, int] | None:
    """Decompress a gzip file to a new file in ``output_dir`` and return its URI and length.

    Returns None if the file is not gzip, is corrupt or empty, or Arrow does not support the output
    URI scheme. Each call writes to a unique file, so failed or retried tasks cannot affect others.
    """
    with open_document(uri) as file:
        if file.read(len(_GZIP)) != _GZIP:
            return None
        file.seek(0)
        name = uuid.uuid4().hex
        try:
            filesystem, path = _resolve_uri(output_dir)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{name}") as output:
                length = sum(
                    map(output.write, read_decompressed_pages(file, page_size))
                )
        except ValueError:
            return None
    return (f"{output_dir}/{name}", length) if length else None


def read_part_pages(
    file: BinaryIO,
    start: int,
    end: int,
    row_tag: str,
    encoding: str | None,
    page_size: int,
) -> Iterator[bytes]:
    """Yield a standalone document of the records that start in the byte range ``[start, end)``.

    For bzip2, the range selects blocks by start offset, and records that start in them are read.
    """
    row_pattern = re.compile(b"<" + re.escape(row_tag.encode()) + rb"[ \t\r\n/>]")
    limit = end - start + _SEARCH_BYTES
    if is_bzip2(file):
        with _translate_corruption_errors(), bz2.open(file) as stream:
            header_end, closing_tags = _find_header_and_closing_tags(
                stream, row_pattern, row_tag, encoding, limit
            )
            yield from read_pages(stream, 0, header_end if start else 0, page_size)
        blocks = ((offset < end, block) for offset, block in iter_blocks(file, start))
        yield from _read_part_records(
            blocks, row_pattern, closing_tags, begun=not start
        )
        return
    length = file.seek(0, io.SEEK_END)
    header_end, closing_tags = _find_header_and_closing_tags(
        file, row_pattern, row_tag, encoding, min(limit, length)
    )
    part_start = (
        _find_next_record(file, row_pattern, max(start, header_end), min(end, length))
        if start
        else 0
    )
    if start:
        yield from read_pages(file, 0, header_end, page_size)
    if part_start is None:
        yield closing_tags
        return
    part_end = _find_next_record(file, row_pattern, max(end, header_end), length)
    yield from read_pages(
        file, part_start, length if part_end is None else part_end, page_size
    )
    if part_end is not None:
        yield closing_tags


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI, whose non-ASCII characters are unescaped, to a filesystem and path."""
    encoded_uri = quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    return fs.FileSystem.from_uri(encoded_uri)


@contextmanager
def _translate_corruption_errors() -> Iterator[None]:
    try:
        yield
    except (EOFError, zlib.error, OSError) as error:
        is_corrupt = isinstance(error, EOFError | zlib.error | gzip.BadGzipFile)
        if is_corrupt or str(error) == _CORRUPT_BZIP2_MESSAGE:
            raise ValueError(f"will not decompress: {error}") from error
        raise


def _read_part_records(
    blocks: Iterable[tuple[bool, bytes]],
    row_pattern: re.Pattern,
    closing_tags: bytes,
    begun: bool,
) -> Iterator[bytes]:
    """Yield bytes from the first record starting in a part's blocks up to the first one after them.

    ``blocks`` yields ``(in_part, block)`` pairs. If ``begun`` is true, output starts immediately
    rather than at a record. The end of each block is buffered, as a start tag may span two blocks.
    """
    buffer, part_bytes = b"", 0
    for in_part, block in blocks:
        if not (in_part or begun or part_bytes > 0):
            break
        buffer = buffer + block
        part_bytes = part_bytes + in_part * len(block)
        if not begun and (start_match := row_pattern.search(buffer)):
            buffer = buffer[start_match.start() :]
            part_bytes = part_bytes - start_match.start()
            begun = True
        if begun and (end_match := row_pattern.search(buffer, max(part_bytes, 0))):
            yield buffer[: end_match.start()] + closing_tags
            return
        consumed = max(len(buffer) - len(row_pattern.pattern), 0)
        if begun:
            yield buffer[:consumed]
        buffer = buffer[consumed:]
        part_bytes = part_bytes - consumed
    yield buffer if begun else closing_tags


def _find_next_record(
    file: BinaryIO, row_pattern: re.Pattern, start: int, end: int
) -> int | None:
    for offset in range(start, end, _SEARCH_BYTES):
        file.seek(offset)
        match = row_pattern.search(file.read(_SEARCH_BYTES + len(row_pattern.pattern)))
        if match and offset + match.start() < end:
            return offset + match.start()
    return None


def _find_header_and_closing_tags(
    file: BinaryIO,
    row_pattern: re.Pattern,
    row_tag: str,
    encoding: str | None,
    limit: int,
) -> tuple[int, bytes]:
    """Return the first record's byte offset and the closing tags of its enclosing elements.

    Every part repeats the header, so the search stops at ``limit``, roughly the size of one part.
    """
    parser = expat.ParserCreate(encoding)
    open_tags = []
    matches = []

    def handle_start_element(name: str, _attributes: dict) -> None:
        if name == row_tag and not matches:
            matches.append((parser.CurrentByteIndex, open_tags[::-1]))
        open_tags.append(name)

    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _name: open_tags.pop()
    for page in read_pages(file, 0, limit, _SEARCH_BYTES):
        parser.Parse(page, False)
        if matches:
            break
    offset, ancestors = matches[0] if matches else (0, [])
    if (
        not ancestors
        or _find_next_record(file, row_pattern, offset, offset + 1) is None
    ):
        raise NotSplittableError
    return offset, "".join(f"</{name}>" for name in ancestors).encode("ascii")
