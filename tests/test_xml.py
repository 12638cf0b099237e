"""Tests for XML ingestion. All test XML, well-formed or malformed, is synthetic."""

import bz2
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tableprep.badges import BADGES
from tableprep.sources import xml, xml_parsing
from tableprep.sources.landing import land_documents, land_lines
from tableprep.sources.xml_parsing import parse_document_entries, parse_line_entries
from tableprep.sources.xml_parts import read_decompressed_pages
from tests.support import (
    parse_timestamp,
    to_multiset,
    build_xml_document,
    element,
    collect_rows,
    table,
    write_files,
)

WELL_FORMED_DOCUMENTS = {
    "<b/>": [],
    '\ufeff<?xml version="1.0"?><b><row Id="1" Name=""/></b>': [("1", "")],
    "<b><row\r\n Name = ' a\"b '\n Id='1'></row ><row/></b>\n": [
        ("1", ' a"b '),
        (None, None),
    ],
    '<b><row Name="&lt;&amp;amp;&#9;&#x1FA81;a\tb\nc"/></b>': [
        (None, "<&amp;\t🪁a b c")
    ],
    '<b><!-- <row Id="0"/> --><![CDATA[<row Id="0"/>]]><rows Id="0"/></b>': [],
    '<b><row id="0" ID="0" Id="1"/><row id="0"/></b>': [("1", None), (None, None)],
    '<row Id="1"><g><row Id="2"/></g></row>': [("1", None), ("2", None)],
    '<?xml version="1.0" encoding="ISO-8859-1"?><b><row Name="é"/></b>': [(None, "é")],
}
ILL_FORMED_DOCUMENTS = [
    "",
    "text",
    '<b><row Id="1"/>',
    '<b><row Id="1"/><row Id="2',
    '<b><row Id="1"/><row Name="a & b"/><row Id="3"/></b>',
    '<b><row Id="1"/></b><b/>',
    '<b><row Id="1" Id="2"/></b>',
    '<b><row Name="&#0;"/></b>',
    ' <?xml version="1.0"?><b/>',
]
LINE_CASES = {
    '  <row Id="1" Name=" a " />\r': ("record", "1", " a "),
    '<row Id="" Name=">"/>': ("record", "", ">"),
    "<row/>": ("record", None, None),
    "\t<row Name='a&#10;&amp;'  Id='1' Extra='x'></row> ": ("record", "1", "a\n&"),
    '<row Id="1"  Name="a\tb" />': ("record", "1", "a b"),
    '<row Id="1"><note Id="2"/></row>': ("record", "1", None),
    **dict.fromkeys(
        ["", "<badges>", "\ufeff<?xml?>", "<!-- a -->"], ("markup", None, None)
    ),
    **dict.fromkeys(
        [
            '<row Id="1" /> <row Id="2" />',
            '<badges><row Id="1" />',
            '<row Id="3"><row Id="4"/></row>',
            '\ufeff<row Id="1" />',
            '<row Id="1" /><!-- a -->',
            '<!-- <row Id="1" /> -->',
            '<row Id="1" Name="a',
            '<row Id="1">',
            '<row Id="1" Name="a & b" />',
            '<row Id="1" Name="a < b" />',
            '<row Id="1" Name="&nbsp;" />',
            '<row Id="1" Name="\x01" />',
            '<row Id="1" Name="\uffff" />',
            '<row Id="1" Id="1" />',
            "<row Id=1 />",
            "<rows/>",
        ],
        ("corrupt", None, None),
    ),
}


@pytest.mark.parametrize("page_bytes", [2**20, 7], ids=["one page", "many pages"])
def test_document_parsing_is_all_or_nothing(spark, monkeypatch, page_bytes):
    monkeypatch.setattr(xml_parsing, "_PAGE_BYTES", page_bytes)
    bodies = [*WELL_FORMED_DOCUMENTS, *ILL_FORMED_DOCUMENTS]
    entries_df = parse_document_entries(
        table(spark, zip(bodies, bodies), "file string, body string"), BADGES.fields
    )
    assert to_multiset(
        xml.records(entries_df).select("file", "_id", "_name")
    ) == to_multiset(
        (body, *record)
        for body, records in WELL_FORMED_DOCUMENTS.items()
        for record in records
    )
    assert to_multiset(xml.rejects(entries_df).select("file")) == to_multiset(
        zip(ILL_FORMED_DOCUMENTS)
    )


def test_record_lines_must_be_exactly_one_row_element(spark):
    entries_df = parse_line_entries(
        table(spark, zip(LINE_CASES, LINE_CASES), "line string, line_text string"),
        BADGES.fields,
    )
    actual = collect_rows(entries_df, "line", "corrupt_text", "kind", "_id", "_name")
    assert {line: tuple(parsed) for line, _, *parsed in actual} == LINE_CASES
    assert all(
        corrupt_text == (line if kind == "corrupt" else None)
        for line, corrupt_text, kind, *_ in actual
    )


def test_fast_path_for_plain_lines_matches_full_parser(spark):
    rng = random.Random(1)

    def mutate_line(line: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(line))
            fragment = rng.choice(
                ["", *"<>&\"'= /\t\r\x00\x7f\x85$\\é\ufffd\ufffe🪁", "&amp;"]
            )
            line = line[:position] + fragment + line[position + rng.randrange(2) :]
        return line

    lines_df = table(
        spark,
        [(n, mutate_line(element(n))) for n in range(5000)],
        "n int, line_text string",
    )
    attribute_cols = [F.col("attributes")[field.attribute] for field in BADGES.fields]
    assert to_multiset(
        parse_line_entries(lines_df, BADGES.fields).select(
            "n", "kind", *BADGES.raw_columns
        )
    ) == to_multiset(parse_line_entries(lines_df).select("n", "kind", *attribute_cols))


def test_line_layout_splits_into_partitions_and_matches_document_layout(
    spark, tmp_path
):
    text = "\ufeff" + build_xml_document(
        *[element(n, name=f" é&amp;{n} ") for n in range(3000)]
    )
    source = write_files(tmp_path, {"big.xml": text.replace("\n", "\r\n")})
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        line_entries_df = xml.XmlDump(source, "lines").entries(spark, BADGES.fields)
        assert line_entries_df.rdd.getNumPartitions() > 4
        records = to_multiset(xml.records(line_entries_df))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(records) == 3000
    assert records == to_multiset(
        xml.records(xml.XmlDump(source).entries(spark, BADGES.fields))
    )


def test_documents_use_declared_encoding_and_undecodable_lines_are_rejected(
    spark, tmp_path
):
    latin1_xml = (
        '<?xml version="1.0" encoding="ISO-8859-1"?>\n<b>\n<row Name="é" />\n</b>'
    )
    source = write_files(tmp_path, {"latin.xml": latin1_xml.encode("latin-1")})
    entries_df = xml.XmlDump(source).entries(spark, BADGES.fields)
    assert collect_rows(xml.records(entries_df), "_name") == [("é",)]
    assert (
        xml.rejects(xml.XmlDump(source, "lines").entries(spark, BADGES.fields)).count()
        == 1
    )


def test_splitting_large_documents_preserves_parse_results(
    spark, tmp_path, monkeypatch
):
    large_xml = build_xml_document(*[element(n, name=f"é🪁{n}") for n in range(2000)])
    rows = "".join(map(element, range(100)))
    splittable = {
        "a b%.xml": large_xml,
        "entities": f'<!DOCTYPE b [<!ENTITY n "x">]><b><g>{rows}</g><g>{rows}<row Name="&n;"/>'
        "</g></b>",
        "long gaps": f"<!--{' ' * 3000}--><b><row/>{' ' * 9000}{rows}</b>{' ' * 9000}",
    }
    unsplittable = {
        "comment": f"<b>{rows}<!-- {rows} -->{rows}</b>",
        "nested": f"<b><row/><row>{rows}</row></b>",
        "wide": f"<b>{rows}</b>".encode("utf-16"),
        "cut off": large_xml[:-10],
        "two roots": f"<b>{rows}</b><b>{rows}</b>",
        "bad inside": f"<b>{rows}&{rows}</b>",
    }
    files = {**splittable, **unsplittable, "small.xml": build_xml_document(element(1))}
    source = write_files(tmp_path, files)
    expected = to_multiset(xml.XmlDump(source).entries(spark, BADGES.fields))
    monkeypatch.setattr(xml_parsing, "_PAGE_BYTES", 1001)
    dump = xml.XmlDump(source, part_bytes=2000)
    streamed_df = (
        dump.read(spark).filter("body IS NULL").groupBy("file").agg(F.count("part") > 1)
    )
    assert to_multiset(streamed_df.drop("file")) == {
        (True,): len(splittable),
        (False,): len(unsplittable),
    }
    entries_df = dump.entries(spark, BADGES.fields)
    assert to_multiset(entries_df) == expected
    assert (xml.records(entries_df).count(), xml.rejects(entries_df).count()) == (
        2705,
        3,
    )


def test_reads_only_listed_files_when_names_contain_special_characters(spark, tmp_path):
    names = ["a[1].xml", "a1.xml", "b {x}*.xml", "b é%20.xml"]
    dump = xml.XmlDump(
        write_files(tmp_path, {name: build_xml_document(element(1)) for name in names})
    )
    for file, path in collect_rows(dump.listing(spark), "file", "path"):
        assert collect_rows(dump.read(spark, [path]), "file") == [(file,)]


def test_reads_large_document_with_special_characters_in_file_name(spark, tmp_path):
    source = write_files(
        tmp_path, {"b é%20 [1].xml": build_xml_document(*map(element, range(20)))}
    )
    assert xml.records(xml.XmlDump(source, part_bytes=500).entries(spark)).count() == 20


@pytest.mark.parametrize("partitions", [1, 9])
def test_land_lines_preserves_text_and_file_name_under_any_partitioning(
    spark, tmp_path, partitions
):
    names = ["a.xml", "dump 1 é.xml", "", "~", "x/y+%20" * 100]
    texts = ["\ufeff" + element(1), element(2), "", " \r", "\ufeff"]
    rows = [(name, text) for name in names for text in texts]
    schema = "line_id bigint, file_name string, line_text string"
    lines_df = table(
        spark, [(n, *row) for n, row in enumerate(rows)], schema
    ).repartition(partitions)
    assert to_multiset(
        land_lines(lines_df, str(tmp_path / "dump")).read(spark)
    ) == to_multiset(rows)


def test_archived_documents_round_trip_through_files(spark, tmp_path):
    bodies = enumerate([*WELL_FORMED_DOCUMENTS, *ILL_FORMED_DOCUMENTS], start=-3)
    archive_df = table(spark, bodies, "file long, body string")
    landed_df = land_documents(archive_df, str(tmp_path / "a b")).entries(
        spark, BADGES.fields
    )
    assert to_multiset(
        landed_df.withColumn("file", F.col("file").cast("long")).drop("problem")
    ) == to_multiset(parse_document_entries(archive_df, BADGES.fields).drop("problem"))


def test_read_xml_infers_types_and_preserves_whitespace_and_timestamps(spark, tmp_path):
    records = [
        element(1, "2010-01-02T03:04:05.678", " x "),
        '<row Id="+2" id="a" Class="gold"/>',
    ]
    df = xml.read_xml(
        spark, xml.XmlDump(write_files(tmp_path, {"a": build_xml_document(*records)}))
    )
    assert df.columns[1:] == "_Class _Date _Id _Name _TagBased _UserId _id_".split()
    assert collect_rows(df.drop("file")) == [
        ("3", parse_timestamp("2010-01-02 03:04:05.678"), 1, " x ", False, 10, None),
        ("gold", None, 2, None, None, None, "a"),
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        build_xml_document(element(1), element(2, name="&"), element(3)),
        f"<b>{element(1)}{element(2)}",
    ],
    ids=["bare ampersand", "cut off between records"],
)
def test_read_xml_raises_on_corrupt_file(spark, tmp_path, damaged):
    dump = xml.XmlDump(
        write_files(
            tmp_path, {"a.xml": damaged, "b.xml": build_xml_document(element(9))}
        )
    )
    with pytest.raises(ValueError, match="a.xml is damaged"):
        xml.read_xml(spark, dump)
    assert collect_rows(xml.read_xml(spark, dump, skip_damaged=True), "_Id") == [(9,)]


@pytest.mark.parametrize("part_bytes", [2**20, 40], ids=["loaded", "streamed"])
def test_compressed_document_parsing_is_all_or_nothing(
    spark, tmp_path, monkeypatch, part_bytes
):
    monkeypatch.setattr(xml_parsing, "_PAGE_BYTES", 5000)
    xml_bytes = build_xml_document(
        *[element(n, name=f"é{n}") for n in range(200)]
    ).encode()
    valid_files, corrupt_files = {}, {}
    for suffix, compress in [("gz", gzip.compress), ("bz2", bz2.compress)]:
        compressed = valid_files[f"a.xml.{suffix}"] = compress(xml_bytes)
        valid_files[f"two {suffix}"] = compress(xml_bytes[:99]) + compress(
            xml_bytes[99:]
        )
        corrupt_files[f"cut.{suffix}"], corrupt_files[f"ill-formed.{suffix}"] = (
            compressed[:-2],
            compress(xml_bytes[:-1]),
        )
        corrupt_files[f"checksum.{suffix}"] = compressed[:-4] + bytes(4)
    dump = xml.XmlDump(
        write_files(tmp_path, valid_files | corrupt_files), part_bytes=part_bytes
    )
    entries_df = dump.entries(spark, BADGES.fields)
    actual = collect_rows(
        entries_df, F.url_decode(F.substring_index("file", "/", -1)), "kind", "_name"
    )
    records = [(name, "record", f"é{n}") for name in valid_files for n in range(200)]
    file_statuses = [
        (name, "markup" if name in valid_files else "corrupt", None)
        for name in valid_files | corrupt_files
    ]
    assert to_multiset(actual) == to_multiset(records + file_statuses)


def test_storage_errors_are_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            if size > 3:
                raise OSError("the connection was lost")
            return super().read(size)

    for compress in (gzip.compress, bz2.compress):
        with pytest.raises(OSError, match="connection"):
            list(read_decompressed_pages(FailingStream(compress(b"<b/>")), 100))


def test_document_with_long_prolog_is_still_split(spark, tmp_path):
    text = f"<!--{' ' * 70_000}--><b>{''.join(map(element, range(2000)))}</b>"
    dump = xml.XmlDump(write_files(tmp_path, {"a.xml": text}), part_bytes=100_000)
    assert dump.read(spark).filter("part IS NOT NULL").count() == 3
    assert xml.records(dump.entries(spark, BADGES.fields)).count() == 2000


@pytest.mark.parametrize("layout", ["documents", "lines"])
def test_read_xml_preserves_child_elements_in_compressed_dump(spark, tmp_path, layout):
    text = build_xml_document(
        '<row Id="1"><Name> x </Name><T>1</T><T>2</T></row>', '<row Id="2"> </row>'
    )
    source = write_files(tmp_path, {"a.xml.gz": gzip.compress(text.encode())})
    df = xml.read_xml(spark, xml.XmlDump(source, layout)).drop("file")
    assert df.columns == ["_Id", "Name", "T"]
    assert collect_rows(df) == [(1, " x ", ["1", "2"]), (2, None, None)]


@pytest.mark.parametrize("named", [True, False])
def test_small_documents_land_as_one_file_each_and_are_batched_into_tasks(
    spark, tmp_path, named
):
    num_documents = 80 * spark.sparkContext.defaultParallelism
    bodies = [(n, build_xml_document(element(n))) for n in range(num_documents)]
    archive_df = table(spark, bodies, "file long, body string")
    dump = land_documents(archive_df, str(tmp_path / "dump"), named)
    assert (
        sum(path.is_file() for path in (tmp_path / "dump").rglob("*")) == num_documents
    )
    # Simulate leftover output from a failed task attempt.
    write_files(
        tmp_path / "dump" / "_attempt", {"0.txt": build_xml_document(element(0))}
    )

    entries_df = dump.written(dump.entries(spark, BADGES.fields))
    assert to_multiset(xml.records(entries_df).select("_id")) == to_multiset(
        (str(n),) for n in range(num_documents)
    )
    assert len(entries_df.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
