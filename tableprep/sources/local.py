"""Small driver-local DataFrames that can be read without running a Spark job."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Materialize a bounded result on the driver, such as totals, a top ten or one row per year.

    A plain limit scans only as many files as it needs. The rows stay in the JVM, so values that
    Python cannot represent, such as a date in the year 10000, cause no conversion errors.
    """
    spark, source_jdf = df.sparkSession, df._jdf
    local_jdf = spark._jsparkSession.createDataFrame(
        source_jdf.collectAsList(), source_jdf.schema()
    )
    return DataFrame(local_jdf, spark)
