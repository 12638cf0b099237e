"""End-to-end tests for XML dump jobs. All XML, valid or corrupt, is synthetic."""

import bz2
import gzip
import json
from itertools import chain

import pyarrow.parquet as pq
import pytest

from tableprep.badges import BADGES
from tableprep.plans.dumps import load_typed, publish_document, publish_nested
from tableprep.plans.publish import CorruptDumpError, publish_xml, yearly_store
from tableprep.plans.selective import publish_valid_files
from tableprep.sources.xml import XmlDump
from tableprep.sources.xml_nesting import record_pages
from tests.support import (
    parse_timestamp,
    to_multiset,
    get_data_file_mtimes,
    build_xml_document,
    element,
    collect_rows,
    write_files,
)


def test_publish_document_profiles_and_publishes_all_or_nothing(spark, tmp_path):
    records = [element(n, f"{2020 + n % 2}-06-01T10:00:00.000001") for n in range(300)]
    valid_xml = build_xml_document(
        *records, "<!-- a note --><row Name=' A&#9;'/>"
    ).replace("\n", "")
    input_dir = write_files(
        tmp_path / "in", {"sound": valid_xml, "cut": valid_xml[:-1], "empty": ""}
    )
    store = tmp_path / "store"
    report_path = str(tmp_path / "report")
    dump = XmlDump(f"{input_dir}/sound", part_bytes=5000)
    report = publish_document(spark, dump, str(store), BADGES, report_path)

    stored = yearly_store(spark, str(store), BADGES).read()
    assert to_multiset(stored.select("name", "date")) == {
        ("teacher", parse_timestamp("2020-06-01 10:00:00.000001")): 150,
        ("teacher", parse_timestamp("2021-06-01 10:00:00.000001")): 150,
        ("a\t", None): 1,
    }
    assert report["profile_summary"].first().total_records == 301
    assert {("rows", "in", 301), ("rows", "removed", 0)} <= set(
        collect_rows(report["counts"])
    )

    mtimes_before = get_data_file_mtimes(store)
    for name in ("empty", "cut"):
        with pytest.raises(CorruptDumpError):
            corrupt_dump = XmlDump(f"{input_dir}/{name}", part_bytes=5000)
            publish_document(spark, corrupt_dump, str(store), BADGES, report_path)
    assert get_data_file_mtimes(store) == mtimes_before
    assert spark.read.parquet(f"{report_path}/rejects").count() == 1


def test_load_typed_infers_types_compatible_with_all_values(spark, tmp_path):
    files = {
        "a": '<b><row N="+7" n="x" a.b="TRUE" At="2020-01-01T01:00:00+01:00"/><row/></b>',
        "b": '<b><row N="007" n=" x" a.b="false" At="2020-01-01"/><row N="-9007199254740993"/></b>',
        "c": '<b><row N="cut off"/>',
    }
    report = load_typed(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "store")
    )
    midnight = parse_timestamp("2020-01-01")
    assert set(collect_rows(report["columns"])) == {
        ("At", "timestamp", 4, 2, 1, None, None, midnight, midnight, None),
        ("N", "bigint", 4, 1, 2, -(2**53) - 1, 7, None, None, None),
        ("a.b", "boolean", 4, 2, 2, None, None, None, None, 1),
        ("n", "string", 4, 2, 2, None, None, None, None, None),
    }
    assert pq.read_table(tmp_path / "store").column_names == ["_At", "_N", "_a.b", "_n"]
    assert collect_rows(report["rows"]) == [(4, 4)] and report["rejects"].count() == 1
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_publish_nested_preserves_attributes_children_and_text(spark, tmp_path):
    first_xml = """<b><row Id="1" id="lower">
        <Award UserId="7"> <Name lang="en"> a&#13;<![CDATA[<b>]]><!-- c -->z </Name> </Award>
        <Award/><Award><Name/><Note> </Note></Award>
        <award>other</award><file>mine</file><x:y.z/>
    </row></b>"""
    second_xml = "<b><g><row>one<i>two</i>three<row Id='inner'/></row></g></b>"
    files = {
        "1.gz": gzip.compress(first_xml.encode()),
        "2.bz2": bz2.compress(second_xml.encode()),
    }
    files |= {"3": "<b/>", "4": "<b><row Lost='1'><Lost/></row>"}
    report = publish_nested(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "store")
    )

    stored = pq.read_table(tmp_path / "store").to_pylist()
    rows_without_nulls = [
        {k: v for k, v in row.items() if v is not None} for row in stored
    ]
    assert sorted(
        ({**row, "file": row["file"][-4:]} for row in rows_without_nulls), key=len
    ) == [
        {"file": ".bz2", "_Id": "inner"},
        {"file": ".bz2", "_VALUE": ["one", "three"], "i": "two"},
        {
            "file": "1.gz",
            "_Id": "1",
            "_id_": "lower",
            "Award": [
                {
                    "_UserId": "7",
                    "Name": {"_VALUE": " a\r<b>z ", "_lang": "en"},
                    "Note": None,
                },
                {"_UserId": None, "Name": None, "Note": None},
                {"_UserId": None, "Name": {"_VALUE": None, "_lang": None}, "Note": " "},
            ],
            "award_": "other",
            "file_": "mine",
            "x:y.z": "",
        },
    ]
    assert (
        collect_rows(report["rows"]) == [(3, 3, True)]
        and report["rejects"].count() == 1
    )


def test_deeply_nested_elements_are_stored_as_text_alongside_typed_attributes(
    spark, tmp_path
):
    files = {"a": f"<b><row Id='1'>{'<d>' * 40}core{'</d>' * 40}</row></b>"}
    report = load_typed(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "store")
    )
    (row,) = pq.read_table(tmp_path / "store").to_pylist()
    assert (
        row["_Id"] == 1 and "core" in str(row["d"]) and report["columns"].count() == 1
    )


def test_unreadable_dump_leaves_store_unchanged(spark, tmp_path):
    store = tmp_path / "store"
    compressed = gzip.compress(build_xml_document(element(1), element(2)).encode())
    files = {
        "sound/a.gz": compressed,
        "bad/a": compressed[:-9],
        "none/a": "",
        "empty/a": build_xml_document(),
    }
    files |= {"mixed/a": build_xml_document(), "mixed/b": "<b><row/>"}
    for name, content in files.items():
        write_files((tmp_path / name).parent, {(tmp_path / name).name: content})
    publish_xml(spark, XmlDump(f"{tmp_path}/sound"), str(store), BADGES)
    mtimes_before = get_data_file_mtimes(store)

    def publish_valid_only(dump):
        return publish_valid_files(
            dump.entries(spark, BADGES.fields), str(store), BADGES
        )

    jobs = [
        lambda dump: publish_xml(spark, dump, str(store), BADGES),
        lambda dump: publish_xml(
            spark, XmlDump(dump.path, "lines"), str(store), BADGES
        ),
        lambda dump: load_typed(spark, dump, str(store)),
        lambda dump: publish_nested(spark, dump, str(store)),
        publish_valid_only,
    ]
    for job in jobs:
        for input_dir in ("bad", "none", "mixed"):
            with pytest.raises(CorruptDumpError, match="left as it was"):
                job(XmlDump(f"{tmp_path}/{input_dir}"))
    assert (
        get_data_file_mtimes(store) == mtimes_before
        and spark.read.parquet(str(store)).count() == 2
    )

    publish_xml(spark, XmlDump(f"{tmp_path}/empty"), str(store), BADGES)
    assert yearly_store(spark, str(store), BADGES).read().count() == 0


def test_simple_child_element_is_serialized_as_plain_text():
    record = b"<row><a>x</a><b>1</b><b>2</b><c> </c></row>"
    (parsed,) = chain(*record_pages([record], None, "row"))
    structured_children = {"b": [{"#": ["1"]}, {"#": ["2"]}], "c": [{"#": [" "]}]}
    assert json.loads(parsed["children"]) == {"=a": "x", **structured_children}


def test_simple_and_complex_forms_of_child_merge_into_one_type(spark, tmp_path):
    files = {
        "a": "<b><row n='1'><many>x</many><rich>y</rich><text>z</text></row></b>",
        "b": "<b><row n='2'><many>p</many><many/><rich k='v'><in>q</in></rich><text/></row></b>",
        "c": "<b><row n='3'><text> </text></row></b>",
    }
    publish_nested(spark, write_files(tmp_path / "in", files), str(tmp_path / "store"))
    stored = (
        pq.read_table(tmp_path / "store").sort_by("_n").select(["many", "rich", "text"])
    )
    assert stored.to_pylist() == [
        {"many": ["x"], "rich": {"_VALUE": "y", "_k": None, "in": None}, "text": "z"},
        {"many": ["p", ""], "rich": {"_VALUE": None, "_k": "v", "in": "q"}, "text": ""},
        {"many": None, "rich": None, "text": " "},
    ]
