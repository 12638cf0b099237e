"""Test helpers for building small DataFrames and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tableprep.badges import BADGES
from tableprep.operators.cleaning import clean

TEXT_SCHEMA = ", ".join(f"{name} string" for name in BADGES.raw_columns)
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *BADGES.raw_schema,
    ]
)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def award(
    id: int | None = 1,
    user: int | None = 10,
    name: str | None = "Teacher",
    date: str | datetime | None = "2020-06-01",
    badge_class: int | None = 3,
    tag: bool | None = False,
) -> tuple:
    """Build a raw badge row with valid defaults."""
    return (
        id,
        user,
        name,
        parse_timestamp(date) if isinstance(date, str) else date,
        badge_class,
        tag,
    )


def raw(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, BADGES.raw_schema)


def create_cleaned_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return clean(raw(spark, rows), BADGES)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, rounding floats to 10 significant digits and converting lists to tuples."""

    def normalise(value: object) -> object:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalise, row)) for row in rows)


def plan_of(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each non-hidden Parquet file, keyed by relative path."""
    files = {file.relative_to(directory): file for file in directory.rglob("*.parquet")}
    return {
        str(relative_path): file.stat().st_mtime_ns
        for relative_path, file in files.items()
        if not any(part[0] in "_." for part in relative_path.parts)
    }


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def element(
    id: int, date: str = "2020-06-01T10:00:00.000", name: str = "Teacher"
) -> str:
    return f'<row Id="{id}" UserId="10" Name="{name}" Date="{date}" Class="3" TagBased="False" />'


def build_xml_document(*elements: str) -> str:
    return "\n".join(
        ['<?xml version="1.0" encoding="utf-8"?>', "<badges>", *elements, "</badges>"]
    )


class SimulatedCrash(Exception):
    """Raised to simulate an application crash at a specific point."""


def stop(*_args: object, **_kwargs: object) -> None:
    raise SimulatedCrash


def crash_after(
    monkeypatch, target: object, method_name: str, call_number: int
) -> None:
    """Patch a method to raise ``SimulatedCrash`` after call ``call_number`` (1-based) completes."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == call_number:
            raise SimulatedCrash

    monkeypatch.setattr(target, method_name, wrapper)
