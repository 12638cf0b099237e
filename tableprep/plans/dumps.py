"""End-to-end jobs for XML dumps: a single large document, or files with no declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableprep.functions import text
from tableprep.functions.columns import explode_rows, col, cols, total, make_unique_name
from tableprep.functions.convert import get_type_name
from tableprep.operators.discovery import describe_schema
from tableprep.plans.profile import profile
from tableprep.plans.publish import publish, raise_corrupt_dump, require_readable_dump
from tableprep.plans.report import Report, VerificationError
from tableprep.sources import xml
from tableprep.sources.local import create_local_df
from tableprep.sources.parquet import read_parquet, validate_no_overlap, write_parquet
from tableprep.sources.scratch import temporary_tables
from tableprep.sources.settings import session_settings
from tableprep.sources.xml_nesting import infer_child_columns
from tableprep.spec import TableSpec

_ROWS_SCHEMA = "records bigint, stored_rows bigint, matches boolean"
_COLUMNS_SCHEMA = (
    "attribute string, stored_type string, stored_rows bigint, null_count bigint, "
    "distinct_values bigint, min_integer bigint, max_integer bigint, min_time timestamp_ntz, "
    "max_time timestamp_ntz, true_count bigint"
)


def publish_document(
    spark: SparkSession,
    dump: xml.XmlDump | str,
    destination: str,
    spec: TableSpec,
    report_to: str | None = None,
) -> Report:
    """Profile, clean, write and verify a dump that must be intact, parsing it only once.

    The report contains the sections from :func:`~tableprep.plans.publish.publish`, plus those from
    :func:`~tableprep.plans.profile.profile` prefixed with ``profile_``. If the document is corrupt,
    truncated or empty, ``rejects`` is saved and ``CorruptDumpError`` is raised before the
    destination is modified.
    """
    dump = xml.XmlDump(dump) if isinstance(dump, str) else dump
    validate_no_overlap(spark, destination, dump.path, *filter(None, [report_to]))
    with temporary_tables(spark) as checkpoint:
        entries = dump.written(dump.entries(spark, spec.fields), checkpoint)
        if not xml.rejects(entries).isEmpty() or entries.isEmpty():
            raise_corrupt_dump(entries, destination, report_to)
        raw = xml.records(entries).drop("file")
        profile_report = profile(
            raw, spec, report_to=report_to and f"{report_to}/profile"
        )
        report = publish(raw, destination, spec, report_to=report_to)
    return Report(
        report,
        **{f"profile_{name}": section for name, section in profile_report.items()},
    )


def load_typed(
    spark: SparkSession,
    dump: xml.XmlDump | str,
    destination: str,
    report_to: str | None = None,
) -> Report:
    """Overwrite ``destination`` with a dump's records, inferring the schema from all of them.

    Each attribute becomes a column prefixed with an underscore. If two names differ only in case,
    readers need ``spark.sql.caseSensitive``. If there are no attributes, each record's source file
    is stored instead. Child elements follow as nested columns of strings.

    ``rejects`` lists corrupt input. ``schema``, ``rows`` and ``columns`` describe the output as
    read back; ``columns`` has the null count, distinct count, min and max for each attribute.
    """
    dump = xml.XmlDump(dump) if isinstance(dump, str) else dump
    validate_no_overlap(spark, destination, dump.path, *filter(None, [report_to]))
    with temporary_tables(spark) as checkpoint:
        entries = dump.written(dump.entries(spark), checkpoint)
        require_readable_dump(entries, destination, report_to)
        records = xml.records(entries)
        attribute_cols = {
            f"_{name}": value for name, value in xml.inferred_columns(records).items()
        }
        output_cols = dict(attribute_cols) or {"file": F.col("file")}
        for name, child in infer_child_columns(records):
            output_cols[make_unique_name(name, output_cols)] = child
        has_case_collision = len({name.lower() for name in attribute_cols}) < len(
            attribute_cols
        )
        settings = {"spark.sql.caseSensitive": "true"} if has_case_collision else {}
        with session_settings(spark, settings):
            write_parquet(
                records.select(*output_cols.values()).toDF(*output_cols), destination
            )
            stored = read_parquet(spark, destination)
            flat = stored.select(*cols(attribute_cols))
            parsed_count = records.count()
            stored_count = stored.count()
            report = Report(
                schema=describe_schema(stored),
                rows=create_local_df(
                    spark,
                    [(parsed_count, stored_count)],
                    "records bigint, stored_rows bigint",
                ),
                columns=(
                    _profile_stored_columns(flat)
                    if attribute_cols
                    else create_local_df(spark, [], _COLUMNS_SCHEMA)
                ),
            ).fetch()
        report = Report(report, rejects=xml.rejects(entries)).save(report_to)
    if parsed_count != stored_count:
        raise VerificationError(f"{stored_count} of {parsed_count} records were stored")
    return report


def publish_nested(
    spark: SparkSession,
    dump: xml.XmlDump | str,
    destination: str,
    report_to: str | None = None,
) -> Report:
    """Overwrite ``destination`` with one nested row per record: its file, attributes and children.

    All values are preserved as strings (see :mod:`~tableprep.sources.xml_nesting`). Files that are
    malformed or fail to decompress are skipped entirely and listed in ``rejects``. If no file is
    readable, that list is saved and ``CorruptDumpError`` is raised before the destination is
    modified. ``schema`` and ``rows`` describe the output as read back.
    """
    dump = xml.XmlDump(dump) if isinstance(dump, str) else dump
    validate_no_overlap(spark, destination, dump.path, *filter(None, [report_to]))
    with temporary_tables(spark) as checkpoint:
        entries = dump.written(dump.entries(spark), checkpoint)
        counts_by_kind = dict(entries.groupBy("kind").count().collect())
        if counts_by_kind.keys() <= {xml.CORRUPT}:
            raise_corrupt_dump(entries, destination, report_to)
        require_readable_dump(entries, destination, report_to)
        write_parquet(xml.as_table(xml.records(entries)), destination)
        stored = read_parquet(spark, destination)
        parsed_count = counts_by_kind.get(xml.RECORD, 0)
        stored_count = stored.count()
        report = Report(
            schema=describe_schema(stored),
            rows=create_local_df(
                spark,
                [(parsed_count, stored_count, parsed_count == stored_count)],
                _ROWS_SCHEMA,
            ),
            rejects=xml.rejects(entries),
        ).save(report_to)
    report.require_matches("rows")
    return report


def _profile_stored_columns(stored: DataFrame) -> DataFrame:
    """Compute exact statistics for every column in one scan, pre-aggregating identical values."""

    def build_cell(field: StructField) -> dict:
        type_name = get_type_name(field.dataType)
        value = col(field.name)
        sql_types = {
            "bigint": "bigint",
            "timestamp": "timestamp_ntz",
            "boolean": "boolean",
        }
        return {
            "attribute": field.name[1:],
            "stored_type": type_name,
            "absent": value.isNull(),
            **{
                n: (value if n == type_name else F.lit(None)).cast(t)
                for n, t in sql_types.items()
            },
            "string": text.text_dedup_key(
                value if type_name == "string" else F.lit(None).cast("string")
            ),
        }

    cells = stored.select(explode_rows(map(build_cell, stored.schema)))
    count = F.col("count")
    true_count = total(F.when(F.col("boolean"), F.col("count")))
    return (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("attribute", "stored_type")
        .agg(
            total(count).alias("stored_rows"),
            total(F.when(F.col("absent"), count)).alias("null_count"),
            F.count_if(~F.col("absent")).alias("distinct_values"),
            F.min("bigint").alias("min_integer"),
            F.max("bigint").alias("max_integer"),
            F.min("timestamp").alias("min_time"),
            F.max("timestamp").alias("max_time"),
            F.when(F.col("stored_type") == "boolean", true_count).alias("true_count"),
        )
    )
