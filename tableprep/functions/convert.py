"""Type conversions that return null for invalid values, regardless of session configuration.

Spark's built-in casts are too lenient for a data-quality tool: they accept ``2019`` as a timestamp,
strip control characters from numbers and drop time zone offsets. Strings are therefore validated
against an explicit grammar first. Leading and trailing spaces are ignored throughout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tableprep.functions.text import normalized
from tableprep.functions.times import from_micros

# Supported target type names, mapped to their Spark data types.
SPARK_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
}

# Accepted boolean strings (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_UTC_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}{_TIME_PATTERN}[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)


def get_type_name(data_type: DataType) -> str:
    """Return the type name used in reports. Both Spark timestamp types map to ``timestamp``."""
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return "timestamp"
    return data_type.simpleString()


def parse_integer(text: Column, target_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits, returning null if malformed or out of range."""
    text = F.trim(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(target_type))


def parse_boolean(text: Column) -> Column:
    token = normalized(text)
    return F.when(token.isin(*FALSE_STRINGS), False).when(
        token.isin(*TRUE_STRINGS), True
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[THH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]]`` to UTC, or null if invalid.

    The separator may be T or a space. A date alone defaults to midnight, a missing time zone
    defaults to UTC, and fractional seconds are truncated to microseconds.
    """
    text = F.trim(text)
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    ).when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), local_time - offset)


def convert(value: Column, source_type: DataType, target_type: str) -> Column:
    """Convert ``value`` from ``source_type`` to one of :data:`SPARK_TYPES`, or null if invalid.

    A typed value is invalid only if the target type cannot represent it exactly. Conversions with
    no natural mapping, such as number to timestamp, parse the value's string representation.
    """
    if source_type == SPARK_TYPES[target_type]:
        return value
    if target_type == "string":
        return value.cast("string")
    if target_type == "boolean":
        return parse_boolean(value.cast("string"))
    if target_type == "timestamp":
        if isinstance(source_type, TimestampType):
            return from_micros(F.unix_micros(value))
        return parse_timestamp(value.cast("string"))
    if isinstance(source_type, IntegralType):
        return value.try_cast(target_type)
    if isinstance(source_type, FractionalType):
        truncated = value.try_cast(target_type)
        return F.when(truncated == value, truncated)
    return parse_integer(value.cast("string"), target_type)
