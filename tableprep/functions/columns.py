"""Helpers for building expressions over columns whose names are not known in advance."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def isin_strings(expression: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate on a SQL expression in one JVM call, even for thousands of strings."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"{expression} IN ({literals or 'NULL'})")


def concat_flag_names(flags: Mapping[str, Column]) -> Column:
    """Join the names of true flags with commas, in order. Return an empty string if none is true."""
    return F.concat_ws(",", *[F.when(flag, name) for name, flag in flags.items()])


def explode_rows(rows: Iterable[Mapping[str, Column | object]]) -> Column:
    """Build a generator expression that expands each input row to one row per mapping in ``rows``.

    Applied to a global aggregate, it unpivots the result from wide to long format and emits every
    row even when the aggregated table was empty.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_hash(columns: Sequence[Column], *seeds: Column | int) -> Column:
    """Compute a 64-bit row hash that accounts for the position of nulls.

    Spark's hash functions skip nulls, so ``(1, null)`` and ``(null, 1)`` would otherwise collide.
    """
    return F.xxhash64(*map(F.lit, seeds), *columns, *map(F.isnull, columns))
