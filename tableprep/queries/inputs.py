"""Readers for the queries' input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.badges import BADGES
from tableprep.operators.cleaning import clean
from tableprep.sources.landing import land_documents
from tableprep.sources.scratch import new_scratch_path
from tableprep.sources.tables import read_table, ensure_parallelism
from tableprep.sources.xml import XmlDump


def raw_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current raw dump."""
    return read_table(spark, data_dir, "badges")


def earlier_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previous raw dump."""
    return read_table(spark, data_dir, "badges_prev")


def awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the current dump."""
    return clean(raw_badges(spark, data_dir), BADGES)


def xml_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived XML files as a DataFrame with ``file`` and ``body`` columns."""
    files = read_table(spark, data_dir, "badge_xml_files")
    return ensure_parallelism(files.select(F.col("file_id").alias("file"), "body"))


def xml_document_dump(
    spark: SparkSession, data_dir: str, named: bool = True
) -> XmlDump:
    """Write the archived XML documents to files in a scratch directory and return the dump."""
    return land_documents(
        xml_documents(spark, data_dir), new_scratch_path(spark, "dump"), named
    )
