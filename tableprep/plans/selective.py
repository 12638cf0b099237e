"""Conditional publishing: filter or validate by row, key, file or entire dump."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col, cols, total
from tableprep.operators import checks
from tableprep.operators.cleaning import (
    clean,
    invalid_flags,
    invalid_values,
    typed,
    with_year,
)
from tableprep.operators.comparing import compare_counts, reconcile_counts
from tableprep.operators.joins import lookup
from tableprep.operators.keys import keep_most_complete
from tableprep.operators.profiling import group_sizes, row_count
from tableprep.plans.publish import require_readable_dump, store_by_year, yearly_store
from tableprep.plans.report import Report, run_concurrently
from tableprep.sources import xml
from tableprep.sources.parquet import validate_no_overlap, write_parquet
from tableprep.sources.scratch import temporary_tables
from tableprep.spec import Rule, TableSpec


def publish_valid_rows(
    raw: DataFrame,
    destination: str,
    quarantine_path: str,
    spec: TableSpec,
    rules: Sequence[Rule] | None = None,
    report_to: str | None = None,
) -> Report:
    """Clean and publish valid rows, and quarantine invalid rows unchanged with their ``reasons``.

    ``account`` reads both outputs back and counts their rows by destination, reasons and year;
    ``reconciliation`` compares their combined row count with the input.
    """
    spark = raw.sparkSession
    validate_no_overlap(spark, destination, quarantine_path)
    # Rules are evaluated on typed values, but the quarantine must preserve the original rows.
    validated = typed(
        raw.withColumn("_row", F.struct(*cols(raw.columns))), spec.fields
    ).select(
        "_row.*",
        checks.violation_reasons(spec.rules if rules is None else rules).alias(
            "reasons"
        ),
    )
    is_valid = F.col("reasons") == ""
    store, quarantine = run_concurrently(
        spark,
        [
            partial(store_by_year, validated.filter(is_valid), destination, spec),
            partial(write_parquet, validated.filter(~is_valid), quarantine_path),
        ],
    )
    stored = store.read().select(F.lit("stored"), F.lit(""), col(spec.year))
    quarantined = with_year(
        typed(quarantine.read(), [spec.time]), spec.time.raw, spec.year
    ).select(F.lit("quarantine"), "reasons", col(spec.year))
    output_rows = stored.union(quarantined).toDF("destination", "reasons", spec.year)
    report = Report(
        account=group_sizes(output_rows, *output_rows.columns),
        reconciliation=compare_counts(raw, output_rows, []),
    )
    report = report.fetch().save(report_to)
    report.require_matches("reconciliation")
    return report


def publish_deduplicated(
    raw: DataFrame, destination: str, spec: TableSpec, report_to: str | None = None
) -> Report:
    """Publish the most complete cleaned row per key, with the key's input row count in ``copies``.

    ``counts`` has the input, output and removed row counts; ``reconciliation`` compares the sum
    of ``copies`` with the input row count. ``stored`` is the published data.
    """
    value_columns = [field.name for field in spec.fields if field != spec.key]
    deduped = keep_most_complete(
        clean(raw, spec), spec.key.name, spec.time.name, value_columns
    )
    stored = write_parquet(deduped, destination, [spec.year]).read()
    report = Report(
        counts=reconcile_counts(raw, stored),
        reconciliation=compare_counts(stored, raw, [], weight="copies"),
    )
    report = report.fetch().save(report_to)
    report.require_matches("reconciliation")
    return Report(report, stored=stored)


def publish_with_quality_gate(
    raw: DataFrame,
    baseline: DataFrame,
    destination: str,
    spec: TableSpec,
    tolerance: Fraction = Fraction(1, 1000),
    report_to: str | None = None,
) -> Report:
    """Overwrite the store with ``raw`` only if no rule regresses by more than ``tolerance``.

    Violations are compared with ``baseline``. Both inputs are raw dumps, since cleaning masks
    some data quality issues. ``verdict`` is saved before the store is modified; ``outcome``
    reports whether the dump was ``published`` and the number of ``stored_rows``.
    """
    baseline_violations, current_violations = (
        checks.count_violations(typed(dump, spec.fields), spec.rules)
        for dump in (baseline, raw)
    )
    verdict = checks.compare_violations(
        baseline_violations, current_violations, tolerance
    )
    report = Report(verdict=verdict).fetch().save(report_to)
    should_publish = all(rule.passed for rule in report["verdict"].collect())
    if should_publish:
        store_by_year(raw, destination, spec)
    stored = yearly_store(raw.sparkSession, destination, spec).read_or_empty()
    outcome = row_count(stored).select(
        F.lit(should_publish).alias("published"),
        F.col("row_count").alias("stored_rows"),
    )
    return Report(report | Report(outcome=outcome).fetch().save(report_to))


def publish_valid_files(
    entries: DataFrame, destination: str, spec: TableSpec, report_to: str | None = None
) -> Report:
    """Publish well-formed files with no type conversion errors, and reject other files entirely.

    ``entries`` is parsed XML with a ``file`` column. ``files`` reports each file's ``status``
    (loaded, unconvertible or ill_formed) and its row count in the store. ``invalid_values``
    and ``rejects`` show why files were rejected.
    """
    with temporary_tables(entries.sparkSession) as materialize:
        entries = materialize(entries)
        require_readable_dump(entries, destination, report_to)
        num_invalid = sum(
            flag.cast("int") for flag in invalid_flags(entries, spec.fields).values()
        )
        is_well_formed = F.count_if(F.col("kind") == xml.CORRUPT) == 0
        file_statuses = entries.groupBy("file").agg(
            F.when(~is_well_formed, "ill_formed")
            .when(total(num_invalid) > 0, "unconvertible")
            .otherwise("loaded")
            .alias("status"),
            F.when(is_well_formed, F.count_if(F.col("kind") == xml.RECORD)).alias(
                "records"
            ),
            F.when(is_well_formed, total(num_invalid)).alias("bad_values"),
        )
        file_statuses = materialize(file_statuses)
        rejected_files = file_statuses.filter(F.col("status") != "loaded").select(
            "file"
        )
        valid_records = lookup(
            xml.records(entries), rejected_files, ["file"], "left_anti"
        )
        store = write_parquet(
            clean(valid_records, spec, keep=["file"]), destination, [spec.year]
        )
        return Report(
            files=with_stored_rows(file_statuses, store.read()),
            invalid_values=invalid_values(
                xml.records(entries), spec.fields, keep=["file"]
            ),
            rejects=xml.rejects(entries),
        ).save(report_to)


def with_stored_rows(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``stored_rows`` column with the number of rows stored from each source ``file``."""
    counts = stored.groupBy("file").agg(F.count("*").alias("stored_rows"))
    return files.join(counts, "file", "left").fillna(0, ["stored_rows"])
