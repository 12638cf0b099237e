"""Rename, cast and normalize columns using narrow projections that preserve every row."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tableprep.functions.columns import explode_rows, col, cols, concat_flag_names
from tableprep.functions.convert import convert, get_type_name
from tableprep.functions.text import normalized
from tableprep.spec import Field, TableSpec

OnError = Literal["null", "fail"]


def get_raw_types(raw: DataFrame, fields: Sequence[Field]) -> list[DataType]:
    """Return the actual type of each field's raw column, resolved case-insensitively."""
    return [
        column.dataType for column in raw.select(*cols(f.raw for f in fields)).schema
    ]


def cast_fields(raw: DataFrame, fields: Sequence[Field]) -> dict[Field, Column]:
    """Return each field cast to its target type, with invalid values as null."""
    raw_types = get_raw_types(raw, fields)
    return {
        f: convert(col(f.raw), actual_type, f.type)
        for f, actual_type in zip(fields, raw_types)
    }


def invalid_flags(raw: DataFrame, fields: Sequence[Field]) -> dict[Field, Column]:
    """Return a flag per field that is true when a non-null value fails to cast."""
    values = cast_fields(raw, fields)
    return {f: col(f.raw).isNotNull() & value.isNull() for f, value in values.items()}


def presence_flag_names(fields: Sequence[Field]) -> dict[Field, str]:
    """Return the names of the columns that :func:`with_presence_flags` adds."""
    return {field: f"_has{field.raw}" for field in fields}


def with_presence_flags(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a non-null flag for each field, unless the flag column already exists.

    Keeping the flags through a cast lets callers count cast failures without casting twice.
    """
    missing_flags = {
        f: flag
        for f, flag in presence_flag_names(fields).items()
        if flag not in raw.columns
    }
    return raw.withColumns(
        {flag: col(field.raw).isNotNull() for field, flag in missing_flags.items()}
    )


def failed_columns(raw: DataFrame, fields: Sequence[Field]) -> Column:
    """Return the comma-separated names of the raw columns whose value fails to cast."""
    return concat_flag_names(
        {f.raw: flag for f, flag in invalid_flags(raw, fields).items()}
    )


def typed(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast raw columns to their raw types for validation, leaving names and text unchanged."""
    raw_types = get_raw_types(raw, fields)
    return raw.withColumns(
        {
            f.raw: convert(col(f.raw), actual_type, f.raw_type)
            for f, actual_type in zip(fields, raw_types)
        }
    )


def conform(
    raw: DataFrame,
    fields: Sequence[Field],
    on_error: OnError = "null",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast the fields, followed by the ``keep`` columns unchanged.

    A value that fails to cast becomes null. With ``on_error="fail"``, the job fails instead, with
    an error that identifies the value.
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    columns = []
    for field, value in cast_fields(raw, fields).items():
        if on_error == "fail":
            message = F.format_string(
                "%s is not a valid %s: '%s'",
                F.lit(field.raw),
                F.lit(field.type),
                col(field.raw).cast("string"),
            )
            value = F.coalesce(
                value, F.when(col(field.raw).isNotNull(), F.raise_error(message))
            )
        columns.append(value.alias(field.name))
    return raw.select(*columns, *cols(keep))


def normalize_text(df: DataFrame, *columns: str) -> DataFrame:
    """Trim and lower-case text columns in place."""
    return df.withColumns({name: normalized(col(name)) for name in columns})


def with_year(df: DataFrame, time_col: str, year_col: str) -> DataFrame:
    """Add the calendar year of ``time_col`` as ``year_col``."""
    return df.withColumn(year_col, F.year(col(time_col)))


def clean(
    raw: DataFrame,
    spec: TableSpec,
    on_error: OnError = "null",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform and normalize a raw table, then append the year and the ``keep`` columns.

    Duplicates, placeholders and rows that violate rules are preserved. Dropping rows is a separate,
    explicit step.
    """
    df = conform(raw, spec.fields, on_error, keep)
    df = normalize_text(df, *(field.name for field in spec.fields if field.normalize))
    return with_year(df, spec.time.name, spec.year).select(
        *cols([*spec.clean_columns, *keep])
    )


def type_audit(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Report each raw column's expected type, actual type and number of cast failures."""
    is_invalid = invalid_flags(raw, fields)
    counts = raw.agg(
        F.array(*[F.count(col(field.raw)) for field in fields]).alias("present"),
        F.array(*[F.count_if(is_invalid[field]) for field in fields]).alias(
            "uncastable"
        ),
    )
    return counts.select(
        explode_rows(
            {
                "column_name": field.raw,
                "expected_type": field.type,
                "actual_type": get_type_name(actual_type),
                "present": F.col("present")[index],
                "uncastable": F.col("uncastable")[index],
            }
            for index, (field, actual_type) in enumerate(
                zip(fields, get_raw_types(raw, fields))
            )
        )
    )


def invalid_values(
    raw: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cast failure, with the ``keep`` columns, ``attribute`` and ``value``."""
    failure_structs = [
        F.when(
            flag,
            F.struct(
                F.lit(field.attribute).alias("attribute"),
                col(field.raw).cast("string").alias("value"),
            ),
        )
        for field, flag in invalid_flags(raw, fields).items()
    ]
    failures = raw.select(
        *cols(keep), F.array_compact(F.array(*failure_structs)).alias("_offenders")
    )
    exploded = failures.select(*cols(keep), F.inline_outer("_offenders"))
    return exploded.filter(F.col("attribute").isNotNull())
