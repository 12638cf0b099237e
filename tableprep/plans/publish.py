"""Clean a raw table, write it partitioned by year and verify the output."""

from collections import Counter
from typing import NoReturn

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tableprep.functions.columns import col, quoted
from tableprep.functions.convert import get_type_name
from tableprep.operators import checks, profiling
from tableprep.operators.cleaning import (
    OnError,
    clean,
    presence_flag_names,
    typed,
    with_presence_flags,
)
from tableprep.operators.comparing import compare_counts
from tableprep.operators.discovery import describe_schema
from tableprep.plans.profile import COUNTS_SCHEMA
from tableprep.plans.report import Report, run_concurrently
from tableprep.sources import filesystem, xml
from tableprep.sources.local import create_local_df
from tableprep.sources.parquet import (
    Dataset,
    read_parquet,
    validate_no_overlap,
    write_parquet,
)
from tableprep.sources.scratch import temporary_tables
from tableprep.spec import TableSpec

_SAMPLES_PER_NOTICE = 5
_STORED_SCHEMA = (
    "column_name string, expected_type string, stored_type string, matches boolean"
)


class CorruptDumpError(ValueError):
    """Raised when a dump has too little readable data to safely overwrite a store."""


def require_readable_dump(
    entries: DataFrame, destination: str, report_to: str | None = None
) -> None:
    """Save ``rejects`` and raise if a dump with no records would overwrite a non-empty store.

    A dump counts as intentionally empty only if it consists of well-formed documents.
    """
    spark = entries.sparkSession
    if not filesystem.exists(spark, destination) or not xml.records(entries).isEmpty():
        return
    is_document_layout = "corrupt_text" not in entries.columns
    if is_document_layout and not entries.isEmpty() and xml.rejects(entries).isEmpty():
        return
    if not spark.read.schema(StructType()).parquet(destination).isEmpty():
        raise_corrupt_dump(entries, destination, report_to)


def raise_corrupt_dump(
    entries: DataFrame, destination: str, report_to: str | None
) -> NoReturn:
    rejects_df = Report(rejects=xml.rejects(entries)).save(report_to)["rejects"]
    raise CorruptDumpError(
        f"{destination} was left as it was: {rejects_df.take(5) or 'the dump is empty'}"
    )


def yearly_store(
    spark: SparkSession, path: str, spec: TableSpec, **extra_cols: DataType
) -> Dataset:
    """Return the dataset of cleaned rows partitioned by year, with any ``extra_cols`` appended."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in extra_cols.items()
    ]
    return Dataset(
        spark, path, StructType([*spec.clean_schema, *extra_fields]), (spec.year,)
    )


def store_by_year(raw: DataFrame, destination: str, spec: TableSpec) -> Dataset:
    """Overwrite ``destination`` with the cleaned table. Use :func:`publish` to also report and verify."""
    store = yearly_store(raw.sparkSession, destination, spec)
    store.overwrite(clean(raw, spec))
    return store


def report_cleaning(
    raw: DataFrame, spec: TableSpec, report_to: str | None = None
) -> Report:
    """Report the effects of cleaning a table, without writing the cleaned data.

    ``counts`` has the input, output and removed row counts, the spec's notices and the rows per year;
    ``unconvertible`` counts the values that become null when cast. The other sections are the sorted
    years, up to 5 raw rows per notice, 10 cleaned rows and the cleaned schema.
    """
    return _cleaning_sections(raw, clean(raw, spec), spec).save(report_to)


def verify(store: Dataset, expected: DataFrame, report_to: str | None = None) -> Report:
    """Read a dataset back and compare it with ``expected``. Mismatches are reported, not raised.

    ``verification`` compares row counts per partition, ``stored_schema`` compares column types,
    and ``stored_preview`` shows 5 rows.
    """
    return _verification_sections(store, expected).save(report_to)


def publish(
    raw: DataFrame,
    destination: str,
    spec: TableSpec,
    on_error: OnError = "null",
    report_to: str | None = None,
) -> Report:
    """Overwrite ``destination`` with the cleaned table, partitioned by year, and verify the output.

    The report combines :func:`report_cleaning` and :func:`verify`, and a failed verification
    raises after the report is saved. With ``on_error="fail"``, a value that cannot be cast fails the
    job before the destination is modified. If the write is interrupted, it is safe to rerun.
    """
    if report_to:
        validate_no_overlap(raw.sparkSession, destination, report_to)
    cleaned_df = clean(raw, spec)
    report = _cleaning_sections(raw, cleaned_df, spec)
    if on_error == "fail":
        cast_failures = [
            f"{n} in {column}" for column, n in report["unconvertible"].collect() if n
        ]
        if cast_failures:
            raise ValueError(
                f"values that will not convert: {', '.join(cast_failures)}"
            )
    store = yearly_store(raw.sparkSession, destination, spec)
    store.overwrite(cleaned_df)
    report |= _verification_sections(store, report["years"], weight="n")
    report = report.save(report_to)
    report.require_matches("verification", "stored_schema")
    return report


def publish_xml(
    spark: SparkSession,
    dump: xml.XmlDump,
    destination: str,
    spec: TableSpec,
    quarantine_path: str | None = None,
    on_error: OnError = "null",
    report_to: str | None = None,
) -> Report:
    """Parse and cast an entire XML dump once, then :func:`publish` its records.

    Malformed files and corrupt lines are listed in ``rejects``, which is written to
    ``quarantine_path`` if given. ``reconciliation`` compares both output counts with the input. A dump
    with no readable data raises :class:`CorruptDumpError` instead of overwriting a non-empty store.
    """
    validate_no_overlap(spark, destination, dump.path)
    if quarantine_path:
        validate_no_overlap(spark, quarantine_path, dump.path, destination)
    with temporary_tables(spark) as materialize:
        entries_df = with_presence_flags(dump.entries(spark, spec.fields), spec.fields)
        entries_df = dump.written(typed(entries_df, spec.fields), materialize)
        require_readable_dump(entries_df, destination, report_to)

        def publish_records() -> Report:
            return publish(
                xml.records(entries_df), destination, spec, on_error, report_to
            )

        def write_rejects() -> DataFrame:
            if quarantine_path:
                return write_parquet(xml.rejects(entries_df), quarantine_path).read()
            return Report(rejects=xml.rejects(entries_df)).save(report_to)["rejects"]

        report, rejects_df = run_concurrently(spark, [publish_records, write_rejects])
        stored_counts_df = report["verification"].select(
            F.lit(xml.RECORD).alias("kind"), "actual_rows"
        )
        output_counts_df = stored_counts_df.union(
            rejects_df.select(F.lit(xml.CORRUPT), F.lit(1))
        )
        parsed_df = entries_df.filter(F.col("kind").isin(xml.RECORD, xml.CORRUPT))
        reconciliation_df = compare_counts(
            parsed_df, output_counts_df, ["kind"], actual_weight="actual_rows"
        )
        report |= Report(reconciliation=reconciliation_df).fetch().save(report_to)
    report["rejects"] = rejects_df
    report.require_matches("reconciliation")
    return report


def _compute_yearly_metrics(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows, notice violations and cast failures per year in one scan of the cleaned table."""
    presence_flags = presence_flag_names(spec.fields)
    violation_flags = {f"_{rule.tally}": rule.broken() for rule in spec.notices}
    flagged_df = typed(with_presence_flags(raw, spec.fields), spec.fields).withColumns(
        violation_flags
    )
    cleaned_df = clean(
        flagged_df, spec, keep=[*presence_flags.values(), *violation_flags]
    )
    return cleaned_df.groupBy(col(spec.year)).agg(
        F.count("*").alias("n"),
        *[F.count_if(col(f"_{rule.tally}")).alias(rule.tally) for rule in spec.notices],
        *[
            (F.count_if(col(flag)) - F.count(col(f.name))).alias(f.raw)
            for f, flag in presence_flags.items()
        ],
    )


def _cleaning_sections(raw: DataFrame, cleaned: DataFrame, spec: TableSpec) -> Report:
    spark = raw.sparkSession
    yearly_metrics, input_count = run_concurrently(
        spark, [_compute_yearly_metrics(raw, spec).collect, raw.count]
    )
    totals, year_counts = Counter(), []
    for row in yearly_metrics:
        metrics = row.asDict()
        year_counts.append((metrics.pop(spec.year), row.n))
        totals.update(metrics)
    year_counts.sort(key=lambda item: (item[0] is not None, item[0]))
    counts = [
        ("rows", "in", input_count),
        ("rows", "out", totals["n"]),
        ("rows", "removed", input_count - totals["n"]),
        *[("checks", rule.tally, totals[rule.tally]) for rule in spec.notices],
        *[
            ("year", "null" if year is None else str(year), n)
            for year, n in year_counts
        ],
    ]
    cast_failures = [(name, totals[name]) for name in spec.raw_columns]

    samples = Report(preview=profiling.preview(cleaned))
    typed_df = typed(raw, spec.fields).drop(*presence_flag_names(spec.fields).values())
    for rule in spec.notices:
        # Cap the limit at the known violation count so that each scan can stop early.
        sample_size = min(totals[rule.tally], _SAMPLES_PER_NOTICE)
        samples[rule.tally] = profiling.preview(
            checks.find_violations(typed_df, rule), sample_size
        )
    return Report(
        counts=create_local_df(spark, counts, COUNTS_SCHEMA),
        years=create_local_df(spark, year_counts, f"{quoted(spec.year)} int, n bigint"),
        unconvertible=create_local_df(
            spark, cast_failures, "column_name string, n bigint"
        ),
        schema=describe_schema(cleaned),
        **samples.fetch(),
    )


def _verification_sections(
    store: Dataset, expected: DataFrame, weight: str | None = None
) -> Report:
    stored_df = store.read()
    try:
        inferred_df = read_parquet(store.spark, store.path)
    except AnalysisException as error:
        # An empty partitioned dataset has no files to infer a schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        inferred_df = stored_df
    expected_types = {
        field.name: get_type_name(field.dataType) for field in store.schema
    }
    actual_types = {
        field.name: get_type_name(field.dataType) for field in inferred_df.schema
    }
    # An all-null partition column is inferred as void, so fall back to its declared type.
    actual_types |= {
        name: expected_types[name]
        for name in store.partition_by
        if actual_types.get(name) == "void"
    }
    column_types = [
        (name, expected_types.get(name, "absent"), actual_types.get(name, "absent"))
        for name in expected_types | actual_types
    ]

    report = Report(
        verification=compare_counts(expected, stored_df, store.partition_by, weight),
        stored_preview=profiling.preview(inferred_df, 5),
    ).fetch()
    schema_rows = [
        (name, declared, actual, declared == actual)
        for name, declared, actual in column_types
    ]
    return Report(
        report, stored_schema=create_local_df(store.spark, schema_rows, _STORED_SCHEMA)
    )
