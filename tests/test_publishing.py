from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableprep.badges import BADGES
from tableprep.operators.cleaning import clean
from tableprep.plans import publish, selective
from tableprep.plans.collect import collect
from tableprep.plans.load import FileLoad
from tableprep.plans.report import VerificationError
from tableprep.sources import filesystem, scratch
from tableprep.sources.parquet import Dataset, UnsafeDestinationError, write_parquet
from tableprep.sources.xml import XmlDump
from tests.support import (
    TEXT_SCHEMA,
    SimulatedCrash,
    parse_timestamp,
    award,
    to_multiset,
    create_cleaned_df,
    get_data_file_mtimes,
    build_xml_document,
    element,
    raw,
    collect_rows,
    stop,
    table,
    write_files,
)

ROWS = [
    award(1, date="2019-12-31 23:59:59.999"),
    award(2, name=" N/A"),
    award(3, -1, date=None),
]


def read_yearly_store(spark, path: Path):
    return publish.yearly_store(spark, str(path), BADGES).read()


def test_publish_writes_snappy_parquet_partitioned_by_year_and_returns_report(
    spark, tmp_path
):
    report = publish.publish(raw(spark, ROWS), str(tmp_path), BADGES)

    assert to_multiset(read_yearly_store(spark, tmp_path)) == to_multiset(
        create_cleaned_df(spark, ROWS)
    )
    files = get_data_file_mtimes(tmp_path)
    assert {name.split("/")[0] for name in files} == {
        f"badge_year={year}" for year in (2019, 2020, "__HIVE_DEFAULT_PARTITION__")
    }
    assert (
        pq.read_metadata(tmp_path / min(files)).row_group(0).column(0).compression
        == "SNAPPY"
    )
    assert collect_rows(report["years"]) == [(None, 1), (2019, 1), (2020, 1)]
    assert {("rows", "removed", 0), ("checks", "system_user_rows", 1)} < set(
        collect_rows(report["counts"])
    )
    assert collect_rows(report["placeholder_names"]) == [ROWS[1]]
    assert report["preview"].count() == report["stored_preview"].count() == 3


@pytest.mark.parametrize("rows", [[], [award(date=None)]], ids=["no rows", "no dates"])
def test_store_without_years_is_read_with_clean_schema(spark, tmp_path, rows):
    publish.publish(raw(spark, rows), str(tmp_path), BADGES)
    assert read_yearly_store(spark, tmp_path).schema == BADGES.clean_schema
    assert read_yearly_store(spark, tmp_path).count() == len(rows)


def test_republish_removes_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    publish.store_by_year(raw(spark, ROWS), str(tmp_path), BADGES)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish.store_by_year(raw(spark, ROWS[1:2]), str(tmp_path), BADGES)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [folder.name for folder in tmp_path.glob("badge_year=*")] == [
        "badge_year=2020"
    ]


def test_rejects_destination_containing_source_or_unrelated_files(spark, tmp_path):
    nested_source_df = write_parquet(
        raw(spark, ROWS), str(tmp_path / "a b" / "part=1")
    ).read()
    with pytest.raises(UnsafeDestinationError, match="contains the source"):
        publish.store_by_year(nested_source_df, str(tmp_path / "a b"), BADGES)
    source = write_files(tmp_path / "xml", {"a.xml": build_xml_document(element(1))})
    with pytest.raises(UnsafeDestinationError, match="overlaps"):
        publish.publish_xml(spark, XmlDump(source), f"{source}/../xml/", BADGES)
    with pytest.raises(UnsafeDestinationError, match="no part of a dataset"):
        publish.store_by_year(raw(spark, ROWS), source, BADGES)
    assert nested_source_df.count() == 3 and (tmp_path / "xml" / "a.xml").exists()


def test_detects_unrelated_file_among_many_partitions(spark, tmp_path, monkeypatch):
    for year in range(1500):
        (tmp_path / f"badge_year={year}").mkdir()
    (tmp_path / "notes.txt").write_text("keep me")
    original_names_in = filesystem.names_in
    monkeypatch.setattr(
        filesystem, "names_in", lambda *args: sorted(original_names_in(*args))
    )
    with pytest.raises(UnsafeDestinationError, match="notes.txt"):
        publish.store_by_year(raw(spark, ROWS), str(tmp_path), BADGES)
    assert (tmp_path / "notes.txt").exists()


def test_collect_detects_rows_dropped_during_cleaning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tableprep.plans.collect.clean", lambda *args: clean(*args).filter("id > 1")
    )
    with pytest.raises(VerificationError):
        collect({"main": raw(spark, ROWS)}, {}, str(tmp_path), BADGES)


def test_strict_publish_fails_before_modifying_store(spark, tmp_path):
    publish.store_by_year(raw(spark, ROWS), str(tmp_path), BADGES)
    mtimes_before = get_data_file_mtimes(tmp_path)
    invalid_df = table(spark, [("1", "1", "x", "soon", "1", "no")], TEXT_SCHEMA)
    with pytest.raises(ValueError, match="1 in _date"):
        publish.publish(invalid_df, str(tmp_path), BADGES, on_error="fail")
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_incomplete_write_fails_verification(spark, tmp_path, monkeypatch):
    overwrite = Dataset.overwrite
    monkeypatch.setattr(
        Dataset, "overwrite", lambda self, df: overwrite(self, df.limit(2))
    )
    with pytest.raises(VerificationError):
        publish.publish(raw(spark, ROWS), str(tmp_path), BADGES)


def test_verify_reports_schema_mismatch_without_raising(spark, tmp_path):
    df = create_cleaned_df(spark, ROWS)
    write_parquet(
        df.withColumn("id", F.lit("x")).drop("name"), str(tmp_path), [BADGES.year]
    )
    report = publish.verify(publish.yearly_store(spark, str(tmp_path), BADGES), df)
    assert set(collect_rows(report["stored_schema"].filter("not matches"))) == {
        ("id", "bigint", "string", False),
        ("name", "string", "absent", False),
    }
    assert report["verification"].filter("not matches").isEmpty()


def test_corrupt_line_is_quarantined_verbatim_without_affecting_other_lines(
    spark, tmp_path
):
    # Synthetic corrupt record: an unescaped ampersand on a line ending in a carriage return.
    corrupt_line = element(2, name="a & b") + "\r"
    source = write_files(
        tmp_path / "dump",
        {"a.xml": build_xml_document(element(1), corrupt_line, element(3))},
    )
    scratch_dirs_before = set(Path(scratch.get_scratch_root(spark)).glob("*"))
    for _ in range(2):
        report = publish.publish_xml(
            spark,
            XmlDump(source, "lines"),
            str(tmp_path / "store"),
            BADGES,
            str(tmp_path / "held"),
        )
    assert to_multiset(
        read_yearly_store(spark, tmp_path / "store").select("id", "date")
    ) == to_multiset(
        [
            (1, parse_timestamp("2020-06-01 10:00")),
            (3, parse_timestamp("2020-06-01 10:00")),
        ]
    )
    ((file, text),) = collect_rows(
        spark.read.parquet(str(tmp_path / "held")), "file", "corrupt_text"
    )
    assert file.endswith("/a.xml") and text == corrupt_line
    assert set(collect_rows(report["reconciliation"])) == {
        ("record", 2, 2, True),
        ("corrupt", 1, 1, True),
    }
    new_scratch_dirs = (
        set(Path(scratch.get_scratch_root(spark)).glob("*")) - scratch_dirs_before
    )
    assert all(folder.name.startswith("report-") for folder in new_scratch_dirs)


def test_xml_cast_failures_are_counted_or_raise_in_strict_mode(spark, tmp_path):
    # Synthetic invalid values: an unparseable date and a class that overflows a 32-bit integer.
    records = [
        element(1, "soon"),
        element(2, name="N/A"),
        '<row Id="3" Class="3000000000" />',
    ]
    dump = XmlDump(
        write_files(tmp_path / "dump", {"a.xml": build_xml_document(*records)})
    )
    with pytest.raises(ValueError, match="1 in _date, 1 in _class"):
        publish.publish_xml(
            spark, dump, str(tmp_path / "store"), BADGES, on_error="fail"
        )
    assert not (tmp_path / "store").exists()

    report = publish.publish_xml(spark, dump, str(tmp_path / "store"), BADGES)
    assert collect_rows(report["unconvertible"].filter("n > 0")) == [
        ("_date", 1),
        ("_class", 1),
    ]
    assert report["placeholder_names"].columns == ["file", *BADGES.raw_columns]


def test_quarantine_preserves_raw_values_of_invalid_rows(spark, tmp_path):
    invalid_row = ("1", " -5", " N/A", "soon", "3", "no")
    df = table(
        spark, [invalid_row, ("2", "5", "Ok", "2020-01-01", "3", "no")], TEXT_SCHEMA
    )
    selective.publish_valid_rows(
        df, str(tmp_path / "store"), str(tmp_path / "held"), BADGES
    )
    assert collect_rows(read_yearly_store(spark, tmp_path / "store"), "id", "name") == [
        (2, "ok")
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "held"))) == [
        (*invalid_row, "null_date,negative_user,padded_name,placeholder_name")
    ]


def test_quality_gate_blocks_regression_and_accepts_improvement(spark, tmp_path):
    valid_df = raw(spark, [award(1), award(2)])
    invalid_df = raw(spark, [award(user=None)])
    publish.store_by_year(valid_df, str(tmp_path), BADGES)
    mtimes_before = get_data_file_mtimes(tmp_path)
    blocked = selective.publish_with_quality_gate(
        invalid_df, valid_df, str(tmp_path), BADGES
    )
    assert collect_rows(blocked["verdict"].filter("not passed"), "rule") == [
        ("null_user",)
    ]
    assert (
        collect_rows(blocked["outcome"]) == [(False, 2)]
        and get_data_file_mtimes(tmp_path) == mtimes_before
    )
    accepted = selective.publish_with_quality_gate(
        valid_df.limit(1), invalid_df, str(tmp_path), BADGES
    )
    assert collect_rows(accepted["outcome"]) == [(True, 1)]


def test_strict_load_reports_why_each_file_was_rejected(spark, tmp_path):
    files = {
        "ok": build_xml_document(element(1)),
        "junk": build_xml_document(element(2), element(3, "soon")),
        "cut": "<b>",
    }
    entries = XmlDump(write_files(tmp_path / "dump", files)).entries(
        spark, BADGES.fields
    )
    entries = entries.withColumn("file", F.substring_index("file", "/", -1))
    report = selective.publish_valid_files(entries, str(tmp_path / "store"), BADGES)
    assert collect_rows(read_yearly_store(spark, tmp_path / "store"), "id") == [(1,)]
    assert collect_rows(report["invalid_values"]) == [("junk", "Date", "soon")]
    assert collect_rows(report["rejects"], "file") == [("cut",)]


def test_cleaning_is_consistent_across_source_formats(spark, tmp_path):
    source = write_files(
        tmp_path / "dump", {"a.xml": build_xml_document(element(1)), "b.xml": "<row"}
    )
    tables = {
        "typed": raw(spark, [award(date="2020-06-01 10:00")]),
        "text": table(
            spark,
            [("+1", "010", "TEACHER ", "2020-06-01T12:00:00+02:00", "3", "n")],
            TEXT_SCHEMA,
        ),
    }
    parsed = {
        layout: XmlDump(source, layout).entries(spark, BADGES.fields)
        for layout in ("documents", "lines")
    }
    report = collect(tables, parsed, str(tmp_path / "store"), BADGES)
    assert list(to_multiset(report["stored"].drop("source")).values()) == [4]
    assert to_multiset(report["rejects"].select("source")) == to_multiset(
        [("documents",), ("lines",)]
    )


def test_load_is_exactly_once_after_crash_between_store_and_ledger(
    spark, tmp_path, monkeypatch
):
    files = {
        f"{n}.xml": build_xml_document(element(n, f"201{n}-01-01"), element(n))
        for n in range(2, 7)
    }
    source = write_files(tmp_path / "dump", {**files, "7.xml": "<cut>"})
    load = FileLoad(
        spark, XmlDump(source), str(tmp_path / "store"), BADGES, files_per_batch=2
    )
    assert load.run(max_batches=1) == 2
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Dataset, "append", stop)
        load.run()

    # New files move partially loaded files into a later batch; completed files must not be reread.
    write_files(
        tmp_path / "dump",
        {
            "0.xml": build_xml_document(element(0)),
            "1.xml": build_xml_document(),
            "2.xml": "?",
        },
    )
    assert load.run() == 6
    mtimes_before = get_data_file_mtimes(tmp_path / "store")
    assert load.run() == 0 and get_data_file_mtimes(tmp_path / "store") == mtimes_before
    assert to_multiset(load.store.read().select("id")) == to_multiset(
        zip([0, *range(2, 7), *range(2, 7)])
    )
    audit_by_file = {
        file[-5]: rest
        for file, *rest in collect_rows(
            load.account(), "file", "status", "stored_rows", "run"
        )
    }
    assert [audit_by_file[n] for n in "1247"] == [
        ["loaded", 0, 2],
        ["loaded", 2, 1],
        ["loaded", 2, 2],
        ["rejected", 0, 2],
    ]
