import base64
import gzip
import hashlib
import io
import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableprep.llm import paged_bytes, warc
from tableprep.llm.warc_format import Gap, Record, gzip_member, serialize_record, scan
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, collect_rows, table, write_files

PAGES_SCHEMA = "page_id bigint, url string, html string"
CORRUPTION_MODES = ["flip", "cut", "add"]
PAYLOADS = [generate_text(n, 40).encode() for n in range(6)]


def record(payload, **more):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return serialize_record({**fields, **more}, payload)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def extract_payloads(entries):
    return [entry.payload for entry in entries if isinstance(entry, Record)]


@given(
    st.booleans(),
    st.integers(0, 5),
    st.floats(0, 0.999),
    st.sampled_from(CORRUPTION_MODES),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, corrupt_index, offset_fraction, mode
):
    records = [
        gzip_member(record(payload)) if compressed else record(payload)
        for payload in PAYLOADS
    ]
    # Inject synthetic corruption into one record.
    original = records[corrupt_index]
    offset = int(offset_fraction * len(records[corrupt_index]))
    records[corrupt_index] = {
        "flip": original[:offset]
        + bytes([original[offset] ^ 0x55])
        + original[offset + 1 :],
        "cut": original[:offset],
        "add": original[:offset] + b"\x1f\x8b\x08WARC/1.0\r\n\x00" + original[offset:],
    }[mode]
    data = b"".join(records)
    entries = list(scan(data))
    assert extract_payloads(entries) in (
        PAYLOADS,
        PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :],
    )
    assert [entry.start for entry in entries] + [len(data)] == [0] + [
        entry.end for entry in entries
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise", "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 2"), "wrong content length"),
        (record(b"abc").replace(b"WARC-Date", b"Date"), "missing mandatory field"),
        (record(b"abc").replace(b"WARC-Date:", b"WARC-Date"), "malformed header"),
        (
            record(b"abc", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "wrong payload digest",
        ),
        (gzip_member(record(b"abc"))[:10] + b"\xff" * 8, "corrupt gzip member"),
    ],
)
def test_gap_reports_exact_byte_range_and_reason(damaged, reason):
    before = record(PAYLOADS[0])
    after = gzip_member(record(PAYLOADS[1]))
    first, gap, last = scan(before + damaged + after)
    assert gap == Gap(len(before), len(before) + len(damaged), reason)
    assert [first.payload, last.payload] == PAYLOADS[:2]


def test_scan_treats_nested_record_as_payload_and_recovers_whole_file_gzip():
    assert extract_payloads(scan(record(record(b"inner")))) == [record(b"inner")]
    archive = gzip.compress(b"".join(map(record, PAYLOADS)))
    assert extract_payloads(scan(archive)) == PAYLOADS
    *recovered, gap = scan(archive[:-40])
    assert (
        extract_payloads(recovered) == PAYLOADS[:5]
        and gap.reason == "truncated gzip member"
    )


@settings(deadline=None)
@given(st.integers(300, 900), st.integers(0, 6000), st.integers(0, 300))
def test_scan_results_are_independent_of_page_size(page_bytes, offset, missing_bytes):
    uncompressed = b"".join(map(record, PAYLOADS))
    original = gzip_member(uncompressed) + uncompressed + gzip_member(record(b"last"))
    # Simulate corruption by removing a byte range.
    data = original[:offset] + original[offset + missing_bytes :]
    with patch.object(paged_bytes, "PAGE_BYTES", page_bytes):
        paged_entries = list(scan(paged_bytes.from_file(io.BytesIO(data))))
    assert paged_entries == list(scan(data)) and set(
        extract_payloads(paged_entries)
    ) <= {*PAYLOADS, b"last"}


@pytest.mark.parametrize("level", [0, 3])
@pytest.mark.parametrize("count", [1, 2, 6, 600])
def test_corrupt_gzip_member_yields_intact_records_and_one_gap(count, level):
    texts = [generate_text(n, 40).encode() for n in range(count)]
    last_member = gzip_member(record(b"last"))
    member = gzip_member(b"".join(map(record, texts)), level)
    # Simulate a checksum mismatch and a truncated member.
    for corrupted, intact in [
        (member[:-8] + bytes(8), texts),
        (member[:-40], texts[:-1]),
    ]:
        entries = list(scan(corrupted + last_member))
        (gap,) = (entry for entry in entries if isinstance(entry, Gap))
        assert extract_payloads(entries) == [*intact, b"last"]
        assert [entry.start for entry in entries[1:]] == [
            entry.end for entry in entries[:-1]
        ]
        assert gap.end == len(corrupted) and gap.end - gap.start < (
            16 if intact == texts else 500
        )


@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_memory_usage_is_bounded_for_large_files_and_members(pack, monkeypatch):
    monkeypatch.setattr(paged_bytes, "PAGE_BYTES", 1 << 20)
    file = io.BytesIO(pack(record(b"x" * 100_000) * 600))
    tracemalloc.start()
    record_count = sum(
        isinstance(entry, Record) for entry in scan(paged_bytes.from_file(file))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 600 and peak_bytes < 10 << 20


def test_paged_scan_of_large_files_matches_in_memory_scan(spark, tmp_path):
    members = [gzip_member(record(payload)) for payload in PAYLOADS]
    # Simulate corruption by inserting garbage bytes between members.
    files = {"a 1 é%.warc.gz": b"noise".join(members), "b.warc": record(b"small")}
    archive_dir = write_files(tmp_path, files)
    expected = to_multiset(warc.scan_archives(spark, archive_dir))
    assert expected.total() == 12
    assert (
        to_multiset(warc.scan_archives(spark, archive_dir, loaded_bytes=500))
        == expected
    )


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, no_broadcasts
):
    fake_header = "\r\n\r\nWARC/1.1\r\n\x00é😀"
    large_html = "x" * (17 << 20)
    rows = [(n, f"http://a/{n}", "hot") for n in range(300)]
    rows += [(400, None, None), (401, "http://a/é\r\nX: y", ""), (None, "u", "")]
    rows += [
        (402, "u", fake_header),
        (402, "u", fake_header),
        (403, "u", large_html),
        (404, "u", "after"),
    ]
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    warc.write_archives(pages_df, str(archive_dir), records_per_file=100)
    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 3
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1") for f in files)

    records_df, gaps_df = warc.read_archives(spark, str(archive_dir))
    assert gaps_df.isEmpty()
    response_ids = {"hot": 299, "": 401}
    expected = []
    for page_id, _, html in rows:
        response_id = response_ids.get(html or "", page_id)
        record_type, refers_to = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (page_id, len((html or "").encode()), digest(html), record_type, refers_to)
        )
    resolved_df = warc.resolve_revisits(records_df)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert to_multiset(resolved_df.select(*columns)) == to_multiset(expected)
    actual = {
        page_id: values
        for page_id, *values in collect_rows(records_df, "page_id", "url", "payload")
    }
    assert actual[402][1] == fake_header.encode() and actual[400][0] == "about:blank"
    assert actual[401][0] == "http://a/%C3%A9%0D%0AX:%20y"


def test_small_payloads_can_skip_deduplication_and_orphaned_revisit_stays_unresolved(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    warc.write_archives(
        pages_df.coalesce(1), str(tmp_path / "sound"), least_revisit_bytes=3
    )
    (file,) = (tmp_path / "sound").glob("*.warc.gz")
    data = file.read_bytes()
    (response,) = [entry for entry in scan(data) if entry.fields["warc-page-id"] == "4"]
    # Simulate corruption by overwriting the response with zeros.
    corrupted = (
        data[: response.start]
        + bytes(response.end - response.start)
        + data[response.end :]
    )
    records_df, gaps_df = warc.read_archives(
        spark, write_files(tmp_path / "bad", {"a.warc.gz": corrupted})
    )
    assert collect_rows(gaps_df, "start", "end", "damage") == [
        (response.start, response.end, "no version line")
    ]
    resolved_df = warc.resolve_revisits(records_df).select(
        "page_id", "record_type", "payload_bytes"
    )
    assert to_multiset(resolved_df) == to_multiset(
        [(1, "response", 2), (2, "response", 2), (3, "revisit", None)]
    )


def test_empty_input_produces_archives_without_records(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    records_df, gaps_df = warc.read_archives(spark, str(tmp_path / "archives"))
    assert warc.resolve_revisits(records_df).count() == gaps_df.count() == 0
