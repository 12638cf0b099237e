"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, supports column pruning and
gives the optimizer accurate size statistics. It is used wherever one expensive result feeds
several downstream steps.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tableprep.sources import filesystem

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave the setting out. It then uses its own
    working folder, which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = SparkFiles.getRootDirectory()
    return f"{root.rstrip('/')}/tableprep-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path as Parquet and read it back."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` as a scratch table. The files are retained because the result is read lazily."""
    return save(df.sparkSession, df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    with filesystem.own_folder(spark, get_scratch_root(spark)) as temp_dir:
        yield lambda df: save(spark, df, f"{temp_dir}/{uuid.uuid4().hex}")
