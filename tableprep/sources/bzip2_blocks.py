"""Block-level bzip2 reader that lets tasks find and decompress blocks from any byte offset.

A file has one or more streams, each with a header, blocks and a footer. Blocks and footers are not
byte-aligned and start with a *marker*: a 48-bit magic number and a checksum. Hadoop's splittable
reader cannot distinguish corruption from a task failure, so blocks are read here instead, and
corrupt input raises ``ValueError``.
"""

import bz2
import io
import re
import sys
from collections.abc import Iterator
from itertools import chain, pairwise, product, takewhile
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# bzip2 format constants: the stream header, and the block and end-of-stream magic numbers.
_HEADER = re.compile(rb"BZh[1-9]")
_WIDEST_HEADER = b"BZh9"
_BLOCK, _END = 0x314159265359, 0x177245385090
_MARK_BITS, _CHECKSUM_BITS = 80, 32
_CHECKSUM_MASK = 2**_CHECKSUM_BITS - 1
_SEARCH_BYTES = 2**20


class _Marker(NamedTuple):
    bit: int
    is_block: bool
    checksum: int


def is_bzip2(file: BinaryIO, start: int = 0) -> bool:
    """Check for a stream header at byte ``start``, leaving the file positioned there."""
    file.seek(start)
    header = file.read(len(_WIDEST_HEADER))
    file.seek(start)
    return bool(_HEADER.fullmatch(header))


def iter_blocks(file: BinaryIO, start: int) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and verified, decompressed content of each block from ``start`` on."""
    file_size = file.seek(0, io.SEEK_END)
    for marker, next_marker in pairwise(
        chain(_iter_markers(file, start, file_size), [None])
    ):
        if marker.is_block and next_marker:
            yield marker.bit // 8, _decompress_block(file, marker, next_marker.bit)
            continue
        marker_end = _bits_to_bytes(marker.bit + _MARK_BITS)
        if next_marker:
            is_valid_end = next_marker.bit == 8 * (
                marker_end + len(_WIDEST_HEADER)
            ) and is_bzip2(file, marker_end)
        else:
            is_valid_end = marker_end == file_size and not marker.is_block
        if not is_valid_end:
            raise ValueError(f"no stream ends soundly near byte {marker_end}")


def partial_checksum(file: BinaryIO, start: int, end: int) -> tuple[int, int]:
    """Return the number of blocks starting in a byte range, and the range's partial checksum.

    For each block, the stream checksum is rotated left by one bit and XORed with the block's
    checksum; the footer stores the result. The partial checksums of a valid file therefore XOR to
    zero once each is rotated by the number of later blocks (see :func:`rotate_checksum`). This is
    the only way to detect a missing or duplicated block.
    """
    count = checksum = 0
    for marker in takewhile(
        lambda marker: marker.bit < 8 * end, _iter_markers(file, start, end)
    ):
        if marker.is_block:
            count = count + 1
            checksum = (checksum << 1 | checksum >> _CHECKSUM_BITS - 1) & _CHECKSUM_MASK
        checksum ^= marker.checksum
    return count, checksum


def rotate_checksum(share: Column, blocks: Column) -> Column:
    """Rotate a :func:`partial_checksum` left by the number of subsequent ``blocks``."""
    shifted = F.call_function("shiftleft", share, (blocks % _CHECKSUM_BITS).cast("int"))
    return shifted.bitwiseAND(_CHECKSUM_MASK).bitwiseOR(
        F.shiftright(shifted, _CHECKSUM_BITS)
    )


def _iter_markers(file: BinaryIO, start: int, end: int) -> Iterator[_Marker]:
    """Yield markers in order, from byte ``start`` to at least byte ``end``."""
    for chunk_start in range(start, min(end, file.seek(0, io.SEEK_END)), _SEARCH_BYTES):
        file.seek(chunk_start)
        chunk = file.read(_SEARCH_BYTES + _bits_to_bytes(_MARK_BITS))
        markers = []
        for magic, shift in product((_BLOCK, _END), range(8)):
            # At any bit alignment, the 48-bit magic fully covers the five bytes after its first.
            pattern = (magic << 8 - shift).to_bytes(7, "big")[1:6]
            index = 0
            while 0 < (index := chunk.find(pattern, index + 1)) <= _SEARCH_BYTES:
                bit_offset = 8 * (index - 1) + shift
                if bit_offset + _MARK_BITS <= 8 * len(chunk):
                    candidate, checksum = divmod(
                        _bits(chunk, bit_offset, _MARK_BITS), 2**_CHECKSUM_BITS
                    )
                    if candidate == magic:
                        markers.append(
                            _Marker(
                                8 * chunk_start + bit_offset, magic == _BLOCK, checksum
                            )
                        )
        yield from sorted(markers)


def _decompress_block(file: BinaryIO, block: _Marker, end_bit: int) -> bytes:
    """Decompress a block by wrapping it in a single-block stream with the same checksum."""
    start_byte, shift = divmod(block.bit, 8)
    num_bits = end_bit - block.bit
    file.seek(start_byte)
    bits = _bits(file.read(_bits_to_bytes(shift + num_bits)), shift, num_bits)
    bits = bits << _MARK_BITS | _END << _CHECKSUM_BITS | block.checksum
    stream = (bits << -num_bits % 8).to_bytes(
        _bits_to_bytes(num_bits + _MARK_BITS), "big"
    )
    try:
        return bz2.decompress(_WIDEST_HEADER + stream)
    except OSError as error:
        raise ValueError(f"the block at byte {start_byte} is damaged") from error


def _bits(data: bytes, first: int, count: int) -> int:
    end = first + count
    return (
        int.from_bytes(data[first // 8 : _bits_to_bytes(end)], "big") >> -end % 8
        & (1 << count) - 1
    )


def _bits_to_bytes(num_bits: int) -> int:
    return -(-num_bits // 8)
