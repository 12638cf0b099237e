"""The WARC 1.1 record format (ISO 28500) and a scanner that tolerates corrupt data."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from tableprep.llm.paged_bytes import GZIP_WBITS, Inflater, PagedBytes, from_gzip_member

# Constants defined by the WARC and gzip formats.
VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_PATTERN.pattern)
_FIELD_PATTERN = re.compile(
    rb"([!#-'*+\-.0-9A-Z^-z|~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n"
)
_HEADER_END_PATTERN = re.compile(rb"\r\n(?:\r\n|WARC/)")
_DIGEST_PATTERN = re.compile("(md5|sha-?(?:1|256|512)):(.*)", re.IGNORECASE)
_SEARCH_BYTES, _LONGEST_MARKER = 1 << 12, 16


@dataclass(frozen=True)
class Record:
    """A record that passed validation. Field names are lowercase.

    ``start`` and ``end`` give its byte range in the file, or the range of the enclosing gzip member
    if that member is intact.
    """

    start: int
    end: int
    fields: Mapping[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record, and the reason validation failed at its start."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest in Base32, the usual encoding in WARC files."""
    return b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION_LINE, lines.encode(), b"\r\n", block, _BLANK_LINE])


def gzip_member(content: bytes, level: int = 3) -> bytes:
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def scan(data: bytes | PagedBytes, inflated: bool = False) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a plain or gzipped archive in file order.

    After a validation failure, scanning resumes at the next gzip member or version line that yields
    a valid record. Every byte of the file belongs to a record or a gap. With paged ``data``, memory
    use scales with the largest record, not with the size of the file or of a gzip member.
    """
    gap = None
    for entry in _iter_entries(data, inflated):
        if isinstance(entry, Gap):
            gap = replace(gap, end=entry.end) if gap else entry
            continue
        if gap:
            yield gap
        gap = None
        yield entry
    if gap:
        yield gap


def _iter_entries(data: bytes | PagedBytes, inflated: bool) -> Iterator[Record | Gap]:
    position = 0
    while position < len(data):
        start = position
        try:
            if inflated or not _has_marker_at(data, start, _GZIP_MAGIC):
                record = _read_record(data, start)
                position = record.end
                yield record
                continue
            content, end, gzip_error = from_gzip_member(data, start)
            if gzip_error:
                for entry in _recover_records(data, start, content):
                    position = entry.end
                    yield entry
                raise _CorruptRecordError(gzip_error)
            position = end
            yield from (
                replace(member_entry, start=start, end=end)
                for member_entry in scan(content, True)
            )
        except _CorruptRecordError as error:
            end = _find_marker(
                data,
                max(position, start + 1),
                _VERSION_PATTERN if inflated else _RECORD_START_PATTERN,
            )
            yield Gap(position, end, str(error))
            position = end


def _has_marker_at(data: bytes | PagedBytes, position: int, marker: bytes) -> bool:
    return data[position : position + len(marker)] == marker


def _find_marker(data: bytes | PagedBytes, start: int, marker: re.Pattern) -> int:
    """Return the offset of the next ``marker`` match, or the data length if there is none."""
    for position in range(start, len(data), _SEARCH_BYTES):
        match = marker.search(
            data[position : position + _SEARCH_BYTES + _LONGEST_MARKER]
        )
        if match and match.start() < _SEARCH_BYTES:
            return position + match.start()
    return len(data)


def _recover_records(
    data: bytes | PagedBytes, start: int, content: bytes | PagedBytes
) -> Iterator[Record | Gap]:
    """Yield a corrupt gzip member's records and preceding gaps, with compressed byte offsets.

    Without the member's checksum, a record can only be verified by its own digest.
    """
    inflater, inflated_offset, last_end, reason = Inflater(data, start), 0, start, None

    def advance_to(offset: int) -> int:
        nonlocal inflated_offset
        # Stop one byte early so that zlib does not read ahead into the corrupt data.
        inflater.skip(offset - 1 - inflated_offset)
        inflated_offset, search_start = offset - 1, max(
            inflater.position - _LONGEST_MARKER, start + 1
        )
        # Decompressing a truncated member may have consumed the first bits of the next one.
        magic_offset = data[search_start : inflater.position + len(_GZIP_MAGIC)].find(
            _GZIP_MAGIC
        )
        return max(
            inflater.position if magic_offset < 0 else search_start + magic_offset,
            last_end,
        )

    for entry in scan(content, inflated=True):
        if isinstance(entry, Gap) or not _DIGEST_PATTERN.match(
            entry.fields.get("warc-block-digest", "")
        ):
            reason = reason or getattr(
                entry, "reason", "no digest in a damaged gzip member"
            )
            continue
        if reason:
            gap = Gap(last_end, advance_to(entry.start), reason)
            last_end, reason = gap.end, None
            yield gap
        record = replace(entry, start=last_end, end=advance_to(entry.end))
        last_end = record.end
        yield record


def _read_record(data: bytes | PagedBytes, start: int) -> Record:
    version = _VERSION_PATTERN.match(data[start : start + _LONGEST_MARKER])
    if not version:
        raise _CorruptRecordError("no version line")
    header_end = _find_marker(data, start, _HEADER_END_PATTERN)
    if not _has_marker_at(data, header_end, _BLANK_LINE):
        raise _CorruptRecordError("malformed header")
    header = data[start : header_end + 2]
    fields = {}
    position = version.end()
    while line := _FIELD_PATTERN.match(header, position):
        name = line[1].decode().lower()
        # A duplicate required field means this header was truncated and runs into the next one.
        if name in _REQUIRED_FIELDS and name in fields:
            raise _CorruptRecordError("malformed header")
        fields[name] = b" ".join(line[2].split()).decode(errors="replace")
        position = line.end()
    if position < len(header):
        raise _CorruptRecordError("malformed header")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not _has_marker_at(data, block_end, _BLANK_LINE):
        raise _CorruptRecordError("wrong content length")

    payload = block = data[block_start:block_end]
    if not _digest_matches(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("wrong block digest")
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    if has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        raise _CorruptRecordError("wrong payload digest")
    return Record(start, block_end + len(_BLANK_LINE), fields, payload)


def _digest_matches(declared_digest: str | None, content: bytes) -> bool:
    """Check ``content`` against a Base32 or hex digest. Missing digests and unknown algorithms pass."""
    if not (match := _DIGEST_PATTERN.fullmatch(declared_digest or "")):
        return True
    algorithm = match[1].lower().replace("-", "")
    value = match[2]
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = b32encode(digest).decode().lower().rstrip("=")
    return value.lower().rstrip("=") in (base32_digest, digest.hex())
