"""Ingest dumps in different formats into a single dataset."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.cleaning import clean
from tableprep.operators.comparing import compare_counts
from tableprep.plans.report import Report, run_concurrently
from tableprep.sources import xml
from tableprep.sources.parquet import write_parquet
from tableprep.sources.scratch import temporary_tables
from tableprep.spec import TableSpec


def collect(
    tables: Mapping[str, DataFrame],
    parsed_dumps: Mapping[str, DataFrame],
    destination: str,
    spec: TableSpec,
    report_to: str | None = None,
) -> Report:
    """Clean all sources with the same spec and write one dataset partitioned by ``source`` and year.

    ``tables`` contains raw tables with typed or string columns, and ``parsed_dumps`` contains XML
    dump entries; both are keyed by source name. In the report, ``rejects`` lists malformed files
    and corrupt lines, ``reconciliation`` compares stored and raw row counts per source, and
    ``stored`` is the output dataset.
    """
    if tables.keys() & parsed_dumps.keys():
        raise ValueError("every source needs a name of its own")
    spark = next(iter({**tables, **parsed_dumps}.values())).sparkSession
    with temporary_tables(spark) as checkpoint:
        materialized = run_concurrently(
            spark, [partial(checkpoint, df) for df in parsed_dumps.values()]
        )
        entries = dict(zip(parsed_dumps, materialized))
        raw = {**tables, **{name: xml.records(df) for name, df in entries.items()}}
        cleaned = _union_sources(
            {name: clean(table, spec) for name, table in raw.items()}
        )
        stored = write_parquet(cleaned, destination, ["source", spec.year]).read()

        source_rows = _union_sources(
            {name: table.select() for name, table in raw.items()}
        )
        report = Report(
            reconciliation=compare_counts(source_rows, stored, ["source"])
        ).fetch()
        if entries:
            report["rejects"] = _union_sources(
                {
                    name: xml.rejects(
                        df.withColumn("file", F.col("file").cast("string"))
                    )
                    for name, df in entries.items()
                }
            )
        report = report.save(report_to)
    report.require_matches("reconciliation")
    return Report(report, stored=stored)


def _union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    labelled = [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
