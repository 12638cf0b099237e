"""Bucket subpartitions within each year, so that an update rewrites only the affected buckets."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tableprep.functions.columns import quoted
from tableprep.sources import filesystem
from tableprep.sources.parquet import Dataset

_BUCKET_FOLDER_PATTERN = re.compile(r"bucket_(\d+)_of_(\d+)=.*")


@dataclass(frozen=True)
class Buckets:
    """Assigns ranges of ``keys`` consecutive integer keys round-robin to at most ``count`` buckets.

    Keys that increase over time fill buckets sequentially, so a small year partition has few
    buckets and new records cluster in the latest one. The bucket depends only on the key. Both
    settings are encoded in the directory names, so lookups cannot use the wrong bucketing scheme.
    """

    keys: int = 2**24
    count: int = 4096

    @classmethod
    def of(cls, dataset: Dataset) -> "Buckets | None":
        """Return the dataset's bucketing scheme: the default if it is new, None if unbucketed."""
        return cls.found_in(dataset) if _find_year_partition_entry(dataset) else cls()

    @classmethod
    def found_in(cls, dataset: Dataset) -> "Buckets | None":
        """Parse the scheme from the bucket directory names, or return None if there are none."""
        match = _BUCKET_FOLDER_PATTERN.fullmatch(_find_year_partition_entry(dataset))
        return match and cls(*map(int, match.groups()))

    @property
    def column(self) -> str:
        return f"bucket_{self.keys}_of_{self.count}"

    def below(self, dataset: Dataset) -> Dataset:
        """Return ``dataset`` with the bucket partition column added, if not already present."""
        other_fields = [field for field in dataset.schema if field.name != self.column]
        schema = StructType([*other_fields, StructField(self.column, IntegerType())])
        partition_columns = dict.fromkeys([*dataset.partition_by, self.column])
        return replace(dataset, schema=schema, partition_by=tuple(partition_columns))

    def assign(self, df: DataFrame, key: str) -> DataFrame:
        """Add the bucket column, which is null where ``key`` is null."""
        bucket = F.expr(f"pmod({quoted(key)} div {self.keys}, {self.count})")
        return df.withColumn(self.column, bucket.cast("int"))


def _find_year_partition_entry(dataset: Dataset) -> str:
    """Return the name of any bucket or data file directly under a year partition, else ``""``."""
    year_dirs = [
        name for name in filesystem.names_in(dataset.spark, dataset.path) if "=" in name
    ]
    for year_dir in year_dirs:
        for name in filesystem.names_in(dataset.spark, f"{dataset.path}/{year_dir}"):
            if _BUCKET_FOLDER_PATTERN.fullmatch(name) or name.startswith("part-"):
                return name
    return ""
