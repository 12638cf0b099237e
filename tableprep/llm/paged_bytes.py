"""Slice files and gzip members like bytes without loading them fully into memory."""

import copy
import io
import zlib
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from typing import BinaryIO

PAGE_BYTES = 16 << 20
GZIP_WBITS = 31
_FIRST_CHUNK, _LARGEST_CHUNK = 1 << 13, 1 << 16


class PagedBytes:
    """A lazy view of ``length`` bytes, fetched by page index via ``load_page`` with a two-page LRU cache."""

    def __init__(self, length: int, load_page: Callable[[int], bytes]) -> None:
        self._length = length
        self._load = lru_cache(2)(load_page)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, span: slice) -> bytes:
        start, end, _ = span.indices(self._length)
        page_starts = (
            range(start - start % PAGE_BYTES, end, PAGE_BYTES) if start < end else ()
        )
        return b"".join(
            self._load(pos // PAGE_BYTES)[max(start - pos, 0) : end - pos]
            for pos in page_starts
        )


def from_file(file: BinaryIO) -> PagedBytes:
    def load_page(page: int) -> bytes:
        file.seek(page * PAGE_BYTES)
        return file.read(PAGE_BYTES)

    return PagedBytes(file.seek(0, io.SEEK_END), load_page)


def from_gzip_member(
    data: bytes | PagedBytes, start: int
) -> tuple[bytes | PagedBytes, int, str | None]:
    """Decompress the gzip member at ``start`` and return its content, end offset and error, if any.

    A multi-page member is decompressed once up front to find its end and detect errors. The
    decompressor state is checkpointed before each page, so any page can be decompressed on demand.
    """
    inflater = Inflater(data, start)
    content = inflater.read_page()
    if len(content) == PAGE_BYTES:
        checkpoints = [Inflater(data, start)]
        length = PAGE_BYTES
        while length == len(checkpoints) * PAGE_BYTES:
            checkpoints.append(inflater.fork())
            length += len(inflater.read_page())
        content = PagedBytes(length, lambda page: checkpoints[page].fork().read_page())
    return content, inflater.position, inflater.damage


class Inflater:
    """Streaming decompressor for one gzip member. ``position`` is the current byte offset in ``data``."""

    def __init__(self, data: bytes | PagedBytes, position: int) -> None:
        self.position, self.damage = position, None
        self._data = data
        self._state = zlib.decompressobj(GZIP_WBITS)

    def fork(self) -> "Inflater":
        clone = copy.copy(self)
        clone._state = self._state.copy()
        return clone

    def read_page(self) -> bytes:
        return self._read(PAGE_BYTES)

    def skip(self, length: int) -> None:
        for skipped in range(0, length, _LARGEST_CHUNK):
            self._read(min(length - skipped, _LARGEST_CHUNK))

    def _read(self, remaining: int) -> bytes:
        parts = []
        chunk_size = _FIRST_CHUNK
        decompressor = self._state
        while remaining and not decompressor.eof and not self.damage:
            compressed = self._data[self.position : self.position + chunk_size]
            checkpoint = decompressor.copy()
            try:
                parts.append(decompressor.decompress(compressed, remaining))
            except zlib.error:
                parts.append(
                    _decompress_until_error(checkpoint.copy, compressed, remaining)
                )
                self.damage = "corrupt gzip member"
                break
            if not (compressed or parts[-1] or decompressor.eof):
                self.damage = "truncated gzip member"
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self.position += len(compressed) - len(unconsumed)
            remaining = remaining - len(parts[-1])
            chunk_size = min(2 * chunk_size, _LARGEST_CHUNK)
        return b"".join(parts)


def _decompress_until_error(
    restore_checkpoint: Callable, compressed: bytes, max_bytes: int
) -> bytes:
    """Recover the output of ``compressed`` up to the first error, as zlib discards a failed call's output."""

    def try_decompress(length: int, limit: int) -> bytes | None:
        try:
            return (
                restore_checkpoint().decompress(compressed[:length], limit)
                if limit
                else b""
            )
        except zlib.error:
            return None

    length = bisect_left(
        range(1, len(compressed) + 1),
        True,
        key=lambda n: try_decompress(n, max_bytes) is None,
    )
    limit = bisect_left(
        range(1, max_bytes + 1),
        True,
        key=lambda n: try_decompress(length + 1, n) is None,
    )
    return max(
        try_decompress(length, max_bytes) or b"",
        try_decompress(length + 1, limit),
        key=len,
    )
