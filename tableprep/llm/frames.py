"""Column and DataFrame helpers shared by the corpus operators."""

import json
import pickle
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tableprep.functions.columns import col, cols

MIN_LONG = -(2**63)


def text_or_empty(name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(col(name).cast("string"), F.lit(""))


def decode_utf8(value: pa.Scalar) -> str:
    """Decode a binary scalar as UTF-8. Null becomes an empty string; invalid bytes become U+FFFD."""
    return (value.as_py() or b"").decode(errors="replace")


def apply_text_udf(
    func: Callable[[str], object], name: str, return_type: str
) -> Column:
    """Apply ``func`` to each string in column ``name`` using a batched Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(decode_utf8(text)) for text in texts], arrow_type)

    # Marked nondeterministic only so the optimizer won't copy the costly UDF into filters on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        text_or_empty(name).cast("binary")
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def wrap_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the columns of ``df`` in a ``row`` struct and add ``temp_columns`` without name collisions."""
    row = F.struct(*cols(df.columns)).alias("row")
    return df.select(row, *[value.alias(name) for name, value in temp_columns.items()])


def unwrap_row(df: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``added``, replacing any columns with the same name."""
    field_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    row_columns = [F.col("row")[name].alias(name) for name in field_names]
    return df.select(
        *row_columns, *[value.alias(name) for name, value in added.items()]
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    wrapped_df = wrap_row(df, added=struct)
    field_names = wrapped_df.schema["added"].dataType.names
    return unwrap_row(
        wrapped_df, **{name: F.col("added")[name] for name in field_names}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it inside a loop."""
    return F.transform(F.array(value), body)[0]


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash ``seeds`` to a uniform value in (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def find_range_index(key: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``key``, using binary search."""
    boundary_array = array_literal(boundaries, element_type)
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.try_element_at(boundary_array, next_index) <= key, next_index
        ).otherwise(index)

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)
