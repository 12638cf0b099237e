"""Ingest the files of an XML dump as they land."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tableprep.functions.columns import col, total
from tableprep.operators.cleaning import clean
from tableprep.plans.load import batched_store
from tableprep.plans.report import run_concurrently
from tableprep.sources import xml
from tableprep.sources.parquet import Dataset, validate_no_overlap
from tableprep.spec import TableSpec
from tableprep.streaming.runtime import MicroBatch, Schedule


@dataclass(frozen=True)
class LineIngest:
    """Streams a directory of one-record-per-line files into a store and a quarantine table.

    Each line is parsed once. Every output is partitioned by batch, and a replayed batch overwrites
    its own partitions, so restarts produce no duplicates.
    """

    spark: SparkSession
    destination: str
    quarantine_path: str
    spec: TableSpec

    @property
    def store(self) -> Dataset:
        return batched_store(self.spark, self.destination, self.spec)

    @property
    def quarantine(self) -> Dataset:
        return self._by_batch(
            self.quarantine_path, "problem string, corrupt_text string"
        )

    @property
    def arrivals(self) -> Dataset:
        """Counts of lines read and of non-record markup lines skipped, per file and batch."""
        path = f"{self.destination}/_load/arrivals"
        return self._by_batch(path, "total_lines bigint, skipped bigint")

    def start(self, dump: xml.XmlDump, config: Schedule) -> StreamingQuery:
        if dump.layout != "lines":
            raise ValueError(
                "dumps of whole documents are loaded incrementally by FileLoad"
            )
        validate_no_overlap(
            self.spark, self.destination, dump.path, self.quarantine_path
        )
        validate_no_overlap(self.spark, self.quarantine_path, dump.path)
        lines = dump.load(config.reader(self.spark))
        parse = partial(dump.parse, fields=self.spec.fields)
        return config.for_each_batch(lines, parse, self._store)

    def account(self) -> DataFrame:
        """Read back the total, skipped, quarantined and stored line counts per ``file``.

        ``labels`` counts the distinct non-null values of the spec's label in the stored rows.
        """
        stored_counts = (
            self.store.read_or_empty()
            .groupBy("file")
            .agg(
                F.count("*").alias("stored"),
                F.count_distinct(col(self.spec.label.name)).alias("labels"),
            )
        )
        quarantined = self.quarantine.read_or_empty().select(
            "file", F.lit(1).alias("quarantined")
        )
        counts = self.arrivals.read_or_empty()
        for df in (stored_counts, quarantined):
            counts = counts.unionByName(df, allowMissingColumns=True)
        measures = ("total_lines", "skipped", "quarantined", "stored", "labels")
        return counts.groupBy("file").agg(
            *[total(name).alias(name) for name in measures]
        )

    def _store(self, batch: MicroBatch) -> None:
        entries = batch.rows
        line_counts = entries.groupBy("file").agg(
            F.count("*").alias("total_lines"),
            F.count_if(F.col("kind") == xml.MARKUP).alias("skipped"),
        )
        outputs = [
            (self.store, clean(xml.records(entries), self.spec, keep=["file"])),
            (self.quarantine, xml.rejects(entries)),
            (self.arrivals, line_counts),
        ]
        run_concurrently(
            self.spark,
            [
                partial(
                    dataset.overwrite_partitions,
                    df.withColumn("batch", F.lit(batch.number)),
                )
                for dataset, df in outputs
            ],
        )

    def _by_batch(self, path: str, columns_ddl: str) -> Dataset:
        schema = StructType.fromDDL(f"file string, {columns_ddl}, batch int")
        return Dataset(self.spark, path, schema, ("batch",))
