"""Queries that profile and load XML dumps, in whole-document or line-delimited layout."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.badges import BADGES, spec
from tableprep.operators.discovery import infer_attributes
from tableprep.operators.keys import find_content_duplicates
from tableprep.plans.collect import collect
from tableprep.plans.dumps import load_typed
from tableprep.plans.load import FileLoad
from tableprep.plans.profile import profile_xml
from tableprep.plans.publish import publish_xml, yearly_store
from tableprep.plans.report import Report
from tableprep.plans.selective import publish_valid_files
from tableprep.queries.inputs import raw_badges, xml_document_dump, xml_documents
from tableprep.sources import xml
from tableprep.sources.landing import land_lines
from tableprep.sources.scratch import new_scratch_path
from tableprep.sources.tables import read_table
from tableprep.sources.xml_parsing import parse_document_entries, parse_line_entries


def xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from well-formed files as raw strings, and report the rejected files."""
    dump = xml_document_dump(spark, data_dir)
    entries = dump.written(dump.entries(spark, BADGES.fields))
    Report(rejects=xml.rejects(entries)).save()
    return _with_file_id(xml.records(entries))


def xml_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse record lines into raw strings, keeping malformed lines as is in ``corrupt_text``."""
    lines = read_table(spark, data_dir, "badge_xml_lines").select(
        "line_id", "line_text"
    )
    entries = parse_line_entries(lines, BADGES.fields).filter(
        F.col("kind") != xml.MARKUP
    )
    return entries.select("line_id", *BADGES.raw_columns, "corrupt_text")


def xml_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attributes of the XML records and infer a type for each."""
    return infer_attributes(
        xml.records(parse_document_entries(xml_documents(spark, data_dir)))
    )


def xml_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from well-formed files using an inferred schema instead of a spec."""
    return _with_file_id(
        xml.read_xml(spark, xml_document_dump(spark, data_dir), skip_damaged=True)
    )


def xml_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with inferred types, then read them back and profile each column."""
    dump = xml_document_dump(spark, data_dir, named=False)
    return load_typed(spark, dump, new_scratch_path(spark, "store"))["columns"]


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with the same body as an earlier file, which would load duplicate records."""
    files = read_table(spark, data_dir, "badge_xml_files")
    return find_content_duplicates(files, "file_id", "body").withColumnRenamed(
        "original", "original_id"
    )


def profile_xml_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiler on the files and return its counts.

    Excludes the null checks, which the ``nulls`` section covers, and the placeholder check,
    which the cleaning pipeline reports.
    """
    counts = profile_xml(
        spark, xml_document_dump(spark, data_dir, named=False), BADGES
    )["counts"]
    excluded_rules = (
        spec.NULL_DATE,
        spec.NULL_USER,
        spec.NULL_NAME,
        spec.PLACEHOLDER_NAME,
    )
    return counts.filter(~F.col("item").isin([rule.tally for rule in excluded_rules]))


def publish_xml_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline on the files and return the published dataset."""
    destination = new_scratch_path(spark, "store")
    publish_xml(
        spark, xml_document_dump(spark, data_dir, named=False), destination, BADGES
    )
    return yearly_store(spark, destination, BADGES).read()


def publish_xml_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the line-delimited dump; return per-year stats and the quarantined line count."""
    dump = land_lines(
        read_table(spark, data_dir, "badge_xml_lines"), new_scratch_path(spark, "dump")
    )
    destination = new_scratch_path(spark, "store")
    report = publish_xml(
        spark, dump, destination, BADGES, new_scratch_path(spark, "quarantine")
    )
    yearly_stats = (
        yearly_store(spark, destination, BADGES)
        .read()
        .groupBy(F.lit("stored").alias("destination"), BADGES.year)
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("name").alias("names"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    quarantine_stats = report["rejects"].agg(
        F.lit("quarantine").alias("destination"), F.count("*").alias("n")
    )
    return yearly_stats.unionByName(quarantine_stats, allowMissingColumns=True)


def xml_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid files and return the status of every file."""
    entries = parse_document_entries(xml_documents(spark, data_dir), BADGES.fields)
    report = publish_valid_files(entries, new_scratch_path(spark, "store"), BADGES)
    return _with_file_id(report["files"])


def resume_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in three runs: a partial run, a resumed run and a no-op rerun."""
    file_count = read_table(spark, data_dir, "badge_xml_files").count()
    batch_size = min(max(ceil(file_count / 2), 1), FileLoad.files_per_batch)
    dump = xml_document_dump(spark, data_dir)
    load = FileLoad(spark, dump, new_scratch_path(spark, "store"), BADGES, batch_size)
    load.run(max_batches=1)
    load.run()
    load.run()
    return _with_file_id(load.account()).select(
        "file_id", "status", "stored_rows", "run"
    )


def collect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed, text and both XML dumps into one dataset; summarize by source and year."""
    lines = read_table(spark, data_dir, "badge_xml_lines").withColumnRenamed(
        "file_name", "file"
    )
    tables = {
        "badges": raw_badges(spark, data_dir),
        "badges_text": read_table(spark, data_dir, "badges_text"),
    }
    parsed_xml = {
        "badge_xml_files": parse_document_entries(
            xml_documents(spark, data_dir), BADGES.fields
        ),
        "badge_xml_lines": parse_line_entries(
            lines.select("file", "line_text"), BADGES.fields
        ),
    }
    stored_df = collect(tables, parsed_xml, new_scratch_path(spark, "store"), BADGES)[
        "stored"
    ]
    return stored_df.groupBy("source", BADGES.year).agg(
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("name").alias("names"),
        F.count_if(F.col("badge_class") == spec.GOLD).alias("gold"),
        F.count_if("tag_based").alias("tag_awards"),
    )


def _with_file_id(df: DataFrame) -> DataFrame:
    return df.select(F.col("file").cast("bigint").alias("file_id"), "*").drop("file")
