"""Read named Parquet tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from tableprep.functions.columns import col
from tableprep.functions.convert import convert


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, converting timestamp columns to timezone-naive UTC."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    timestamp_columns = {
        field.name: convert(col(field.name), field.dataType, "timestamp")
        for field in df.schema
        if isinstance(field.dataType, TimestampType)
    }
    return df.withColumns(timestamp_columns) if timestamp_columns else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table to the default parallelism ahead of expensive per-row work.

    A DataFrame that already has enough partitions is returned unchanged.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
