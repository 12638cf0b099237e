"""Load a dump of many XML files in batches, so that an interrupted run can resume."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tableprep.operators.cleaning import clean
from tableprep.operators.ordering import with_exclusive_running_total
from tableprep.plans.selective import with_stored_rows
from tableprep.sources import xml
from tableprep.sources.parquet import Dataset, validate_no_overlap
from tableprep.sources.scratch import temporary_tables
from tableprep.spec import TableSpec

_LEDGER_SCHEMA = (
    "file string, status string, problem string, records bigint, batch int, run int"
)


def batched_store(spark: SparkSession, path: str, spec: TableSpec) -> Dataset:
    """Return the dataset of cleaned rows and their source ``file``, partitioned by year and ``batch``.

    Rewriting a batch overwrites only its own partitions, which makes retries idempotent.
    """
    schema = spec.clean_schema.add("file", StringType()).add("batch", IntegerType())
    return Dataset(spark, path, schema, (spec.year, "batch"))


@dataclass(frozen=True)
class FileLoad:
    """A resumable load of a dump of XML documents into the store at ``destination``.

    Each batch is written to the store and then committed by appending a single file to the ledger.
    The ledger is the source of truth for completed files: they are never read again, and the next
    run replaces any rows from an uncommitted batch. A batch is limited to ``files_per_batch`` files
    or roughly ``bytes_per_batch`` bytes, and reads only its own paths.
    """

    spark: SparkSession
    dump: xml.XmlDump
    destination: str
    spec: TableSpec
    files_per_batch: int = 10_000
    bytes_per_batch: int = 256 * 2**30

    @property
    def store(self) -> Dataset:
        return batched_store(self.spark, self.destination, self.spec)

    @property
    def ledger(self) -> Dataset:
        schema = StructType.fromDDL(_LEDGER_SCHEMA)
        return Dataset(self.spark, f"{self.destination}/_load/ledger", schema)

    def run(self, max_batches: int | None = None) -> int:
        """Load up to ``max_batches`` batches of files not yet in the ledger; return the file count."""
        if self.dump.layout != "documents":
            raise ValueError(
                "dumps of lines are loaded incrementally by the streaming ingest"
            )
        validate_no_overlap(self.spark, self.destination, self.dump.path)
        completed_df = self.ledger.read_or_empty()
        last_batch, last_run = (
            n or 0 for n in completed_df.agg(F.max("batch"), F.max("run")).first()
        )
        self._withdraw(last_batch + 1)

        files_loaded = 0
        with temporary_tables(self.spark) as materialize:
            pending_df = materialize(
                self.dump.listing(self.spark).join(completed_df, "file", "left_anti")
            )
            if pending_df.isEmpty():
                return 0
            plan_df = materialize(self._planned(pending_df))
            group_ids = sorted(
                group_id for (group_id,) in plan_df.select("share").distinct().collect()
            )
            for batch_id, group_id in enumerate(
                group_ids[:max_batches], start=last_batch + 1
            ):
                paths = (
                    plan_df.filter(F.col("share") == group_id)
                    .toArrow()["path"]
                    .to_pylist()
                )
                self._load(self.dump.read(self.spark, paths), batch_id, last_run + 1)
                files_loaded += len(paths)
        return files_loaded

    def account(self) -> DataFrame:
        """Return the ledger with each file's row count in the store as ``stored_rows``."""
        return with_stored_rows(self.ledger.read_or_empty(), self.store.read_or_empty())

    def _planned(self, pending_df: DataFrame) -> DataFrame:
        """Group the files into batches up front, sorted by group ID (``share``) for fast filtering."""
        min_file_bytes = ceil(self.bytes_per_batch / self.files_per_batch)
        weight = F.greatest(F.col("length"), F.lit(min_file_bytes))
        offsets_df = with_exclusive_running_total(
            pending_df, ["file", "path"], weight, "before"
        )
        group_id = F.expr(f"before div {min_file_bytes * self.files_per_batch}")
        return offsets_df.select("path", group_id.alias("share")).sortWithinPartitions(
            "share"
        )

    def _load(self, documents: DataFrame, batch_id: int, run_id: int) -> None:
        with temporary_tables(self.spark) as materialize:
            entries_df = self.dump.written(
                self.dump.parse(documents, self.spec.fields), materialize
            )
            cleaned_df = clean(xml.records(entries_df), self.spec, keep=["file"])
            self.store.overwrite_partitions(
                cleaned_df.withColumn("batch", F.lit(batch_id))
            )
            file_status_df = entries_df.groupBy("file").agg(
                F.when(F.count("problem") > 0, "rejected")
                .otherwise("loaded")
                .alias("status"),
                F.max("problem").alias("problem"),
                F.count_if(F.col("kind") == xml.RECORD).alias("records"),
                F.lit(batch_id).alias("batch"),
                F.lit(run_id).alias("run"),
            )
            self.ledger.append(file_status_df.coalesce(1))

    def _withdraw(self, batch_id: int) -> None:
        """Clear an uncommitted batch's partitions, since the retry may contain different files."""
        for year in self.store.partitions():
            self.store.empty_partition(year, batch_id)
