"""Path-based, optionally partitioned Parquet datasets with Snappy compression.

Existing data is only ever replaced through Spark's overwrite modes. Concurrent writers are not
supported.
"""

import io
import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableprep.functions.columns import isin_strings, col, cols, quoted
from tableprep.sources import filesystem

# The value of a partition column, which must be an integer for the dataset to be rewritten.
PartitionValue = int | None
# The values of all partition columns, identifying one leaf directory of data files.
LeafPartition = tuple[PartitionValue, ...]

_DATASET_ENTRY_PATTERN = re.compile(r"[_.].*|part-.*|[^=]+=.*")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class UnsafeDestinationError(ValueError):
    """Raised when a write would destroy its input or files that are not part of the dataset."""


def validate_no_overlap(
    spark: SparkSession, destination: str, *other_paths: str
) -> None:
    """Raise if ``destination`` contains, or is nested under, any of ``other_paths``."""
    for other in other_paths:
        if filesystem.contains(spark, destination, other) or filesystem.contains(
            spark, other, destination
        ):
            raise UnsafeDestinationError(f"{destination} overlaps {other}")


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset with an explicit schema.

    The schema makes an empty dataset readable, and preserves an integer partition column's type
    even when only the null partition exists.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> "Dataset":
        """Define a dataset at ``path`` with the same schema as ``rows``."""
        return cls(rows.sparkSession, path, rows.schema, tuple(partition_by))

    @classmethod
    def found_at(
        cls, spark: SparkSession, path: str, partition_by: Sequence[str]
    ) -> "Dataset":
        """Open a dataset with the merged schema of all its files and integer partition columns."""
        merged_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        data_fields = [
            field for field in merged_schema if field.name not in partition_by
        ]
        partition_fields = [StructField(name, IntegerType()) for name in partition_by]
        return cls(
            spark, path, StructType(data_fields + partition_fields), tuple(partition_by)
        )

    def read(self) -> DataFrame:
        """Read the dataset's current rows. Raises if it has never been written."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(*cols(self.schema.names))

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the dataset does not exist yet."""
        return (
            self.read() if filesystem.exists(self.spark, self.path) else self._no_rows()
        )

    def require_no_other_columns(self) -> None:
        """Raise if existing files have extra columns that a rewrite with this schema would drop."""
        if self.partitions():
            extra_columns = set(self.spark.read.parquet(self.path).columns) - set(
                self.schema.names
            )
            if extra_columns:
                raise UnsafeDestinationError(
                    f"{self.path} also has {', '.join(sorted(extra_columns))}"
                )

    def require_no_deeper_folders(self) -> None:
        """Raise if a partition has folders of its own, which rewriting it would flatten."""
        for partition in filesystem.names_in(self.spark, self.path):
            if "=" in partition:
                names = filesystem.names_in(self.spark, f"{self.path}/{partition}")
                if "=" in next((name for name in names if name[0] not in "_."), ""):
                    raise UnsafeDestinationError(
                        f"{self.path}/{partition} has folders of its own"
                    )

    def declare_schema(self) -> None:
        """Write the schema to Parquet's ``_common_metadata`` summary file, unless it exists.

        Spark checks that file first, so readers see columns that older data files lack.
        """
        metadata_path = f"{self.path}/_common_metadata"
        if not filesystem.exists(self.spark, metadata_path):
            data_fields = [
                field for field in self.schema if field.name not in self.partition_by
            ]
            footer = io.BytesIO()
            pq.write_metadata(to_arrow_schema(StructType(data_fields)), footer)
            filesystem.write_bytes(self.spark, metadata_path, footer.getvalue())

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole dataset, including partitions not present in ``rows``."""
        self._refuse_unsafe_overwrite(rows)
        writer = self._writer(self._balanced(rows)).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        self.recover()
        # Use a unique attempt ID so this job cannot commit files left behind by a failed job.
        writer = self._writer(self._balanced(rows)).option(
            _ATTEMPT_ID_KEY, uuid.uuid4().int % 2**31
        )
        writer.mode("append").parquet(self.path)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._overwrite_partitions(self._balanced(rows))

    def empty_partition(self, *values: PartitionValue) -> None:
        """Truncate the given partition, if it exists, by overwriting it with a zero-row file."""
        names = [
            _HIVE_DEFAULT_PARTITION if value is None else str(value) for value in values
        ]
        partition_dir = "/".join(
            [self.path, *map("=".join, zip(self.partition_by, names, strict=True))]
        )
        if filesystem.exists(self.spark, partition_dir):
            self._no_rows().drop(*self.partition_by).write.mode("overwrite").parquet(
                partition_dir
            )

    def partitions(self) -> set[PartitionValue]:
        """Return the top-level partition values found in the directory listing."""
        prefix = f"{self.partition_by[0]}="
        names = filesystem.names_in(self.spark, self.path)
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return {
            None if value == _HIVE_DEFAULT_PARTITION else int(value) for value in values
        }

    def leaves_of(self, rows: DataFrame) -> list[LeafPartition]:
        """Return the distinct leaf partitions present in ``rows``."""
        return [
            tuple(row)
            for row in rows.select(*cols(self.partition_by)).distinct().collect()
        ]

    def in_leaves(self, partitions: Collection[LeafPartition]) -> Column:
        """Build a filter on the given leaf partitions that Spark can use for partition pruning."""
        value_exprs = [
            f"coalesce(string({quoted(name)}), 'None')" for name in self.partition_by
        ]
        partition_keys = ("/".join(map(str, partition)) for partition in partitions)
        return isin_strings(f"concat_ws('/', {', '.join(value_exprs)})", partition_keys)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[LeafPartition],
        *,
        change_id: str | None = None,
        max_file_rows: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the given leaf partitions with ``rows``, which may derive from this dataset.

        An overwrite deletes a partition's files before moving the new ones in, so a crash in
        between would lose data. The new rows are therefore first written to a hidden staging
        directory, passed to ``verify`` and marked complete; from then on :meth:`recover` can
        finish the commit. Call :meth:`recover` before computing ``rows``.

        If ``max_file_rows`` is set, the caller's partitioning of ``rows`` is preserved instead
        of rebalanced. ``change_id`` identifies the change for :meth:`has_applied`.
        """
        if filesystem.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise UnsafeDestinationError(
                f"the files of {self.path} belong to a streaming sink's log"
            )
        with filesystem.own_folder(
            self.spark, self._pending, marker="complete"
        ) as staging_dir:
            output_df = rows if max_file_rows else self._balanced(rows)
            self._writer(output_df, max_file_rows).parquet(f"{staging_dir}/rows")
            staged = replace(self, path=f"{staging_dir}/rows")
            if verify:
                verify(staged.read())
            staged_partitions = set(self.leaves_of(staged.read()))
            manifest = {
                "id": change_id or uuid.uuid4().hex,
                "emptied": [
                    partition
                    for partition in partitions
                    if partition not in staged_partitions
                ],
                "max_file_rows": max_file_rows,
            }
            filesystem.write_text(
                self.spark, f"{staging_dir}/complete", json.dumps(manifest)
            )
            self._install(staging_dir, manifest)

    def recover(self) -> None:
        """Finish any :meth:`rewrite` that was interrupted after its rows were fully staged."""
        for name in filesystem.names_in(self.spark, self._pending):
            staging_dir = f"{self._pending}/{name}"
            if filesystem.exists(self.spark, f"{staging_dir}/complete"):
                manifest = json.loads(
                    filesystem.read_text(self.spark, f"{staging_dir}/complete")
                )
                if not self.has_applied(manifest["id"]):
                    self._install(staging_dir, manifest)

    def has_applied(self, change_id: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/_applied/{change_id}")

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    def _install(self, staging_dir: str, manifest: dict) -> None:
        staged = replace(self, path=f"{staging_dir}/rows")
        self._overwrite_partitions(staged.read(), manifest["max_file_rows"])
        for partition in manifest["emptied"]:
            self.empty_partition(*partition)
        filesystem.write_text(self.spark, f"{self.path}/_applied/{manifest['id']}", "")

    def _no_rows(self) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*null_columns)

    def _overwrite_partitions(
        self, rows: DataFrame, max_file_rows: int | None = None
    ) -> None:
        writer = self._writer(rows, max_file_rows).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to produce well-sized output files.

        Unlike ``repartition``, a rebalance splits a skewed partition across multiple tasks.
        """
        return (
            rows.hint("rebalance", *cols(self.partition_by))
            if self.partition_by
            else rows
        )

    def _writer(
        self, rows: DataFrame, max_file_rows: int | None = None
    ) -> DataFrameWriter:
        writer = rows.select(*cols(self.schema.names)).write.option(
            "compression", "snappy"
        )
        if max_file_rows:
            writer = writer.option("maxRecordsPerFile", max_file_rows)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _refuse_unsafe_overwrite(self, rows: DataFrame) -> None:
        if not filesystem.exists(self.spark, self.path):
            return
        for name in filesystem.names_in(self.spark, self.path):
            if not _DATASET_ENTRY_PATTERN.fullmatch(name):
                raise UnsafeDestinationError(
                    f"{self.path} holds {name}, which is no part of a dataset"
                )
        for source in filesystem.source_roots(rows):
            if filesystem.contains(self.spark, self.path, source):
                raise UnsafeDestinationError(
                    f"{self.path} contains the source {source}"
                )
            validate_no_overlap(self.spark, self.path, source)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Dataset:
    """Write ``rows`` to ``path``, overwriting any existing dataset."""
    dataset = Dataset.like(rows, path, partition_by)
    dataset.overwrite(rows)
    return dataset


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a dataset, discovering partition columns from its directory layout.

    Without a schema, types are inferred from the files and directory names.
    """
    return (
        spark.read.parquet(path)
        if schema is None
        else Dataset(spark, path, schema).read()
    )
