"""Lookup joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from tableprep.functions.columns import col, row_hash, total

_MAX_HOT_KEYS = 1000
_BYTES_PER_FIELD = 16


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per key.

    ``table`` is scanned first to estimate its size, so it should be materialized. It is broadcast
    if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a sketch finds hot keys,
    including null, that account for over 0.1% of ``rows``. Those rows are broadcast-joined to the
    matching table rows (at most 1,000); only the remaining rows are shuffled.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    (joined,) = lookups(rows, table, on, [how])
    return joined


def lookups(
    rows: DataFrame, table: DataFrame, on: Sequence[str], join_types: Sequence[str]
) -> list[DataFrame]:
    """Return one :func:`lookup` per join type, estimating table size and skew only once."""
    on = list(on)
    if fits_broadcast(table):
        return [rows.join(F.broadcast(table), on, how) for how in join_types]

    key_hash = row_hash([col(name).cast(rows.schema[name].dataType) for name in on])
    hot_keys = _find_hot_keys(rows, key_hash)
    # Without the hint, Spark might still broadcast based on the compressed size on disk.
    sort_merge_table = table.hint("merge")
    if not hot_keys:
        return [rows.join(sort_merge_table, on, how) for how in join_types]
    is_hot = key_hash.isin(hot_keys)
    hot_table = F.broadcast(table.filter(is_hot))
    cold_rows = rows.filter(~is_hot)
    hot_rows = rows.filter(is_hot)
    return [
        cold_rows.join(sort_merge_table, on, how).unionByName(
            hot_rows.join(hot_table, on, how)
        )
        for how in join_types
    ]


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table fits the session's broadcast threshold. Triggers a Spark job."""
    return _estimate_table_bytes(table) <= _get_broadcast_threshold(table.sparkSession)


def _find_hot_keys(rows: DataFrame, key: Column) -> list:
    sketch = rows.select(key.alias("value")).agg(
        F.expr(f"approx_top_k(value, {_MAX_HOT_KEYS}, {10 * _MAX_HOT_KEYS})"),
        F.count("*"),
    )
    top_keys, row_count = sketch.first()
    return [item for item, count in top_keys if count * _MAX_HOT_KEYS > row_count]


def _estimate_table_bytes(table: DataFrame) -> int:
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in table.schema
    )
    return table.agg(total(sum(field_sizes, F.lit(_BYTES_PER_FIELD)))).first()[0]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
        )
    elif isinstance(data_type, AtomicType):
        return F.lit(_BYTES_PER_FIELD)
    else:
        raise TypeError(f"cannot bound the size of a {data_type.simpleString()}")
    return F.coalesce(payload_bytes, zero) + _BYTES_PER_FIELD


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
