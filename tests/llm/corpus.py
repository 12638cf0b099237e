"""Synthetic test documents and the edge-case rows that every operator must accept."""

import random
import re
from pathlib import Path

import duckdb
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th the ing er and ou wh ea ly tion".split(),
    "de": "sch ung ein ich keit tz pf ge ä ü".split(),
    "fr": "eau eux oi ment que é è ier elle ç".split(),
    "es": "ción ado ll ñ rr os ez ja ó ue".split(),
}


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(num_words)
    ]
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    defaults = (None, None, "en", "web")
    full_rows = [(*row, *defaults[len(row) :], len(row[1] or "")) for row in rows]
    return table(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "one"),
    (5, "ÄÖÜ 😀\xa0x y \x00 İ <|endoftext|>"),
    (6, generate_text(6, 60_000)),
    (7, "x" * 100_000),
    (8, generate_text(8), None, None),
    (9, generate_text(9)),
    (9, generate_text(9)),
    (9, generate_text(10)),
    (None, generate_text(11)),
    (-(2**63), generate_text(12)),
    (2**63 - 1, generate_text(12)),
]
# Column names that collide with the operators' internal columns or are hard to quote.
CONFLICTING_COLUMNS = [
    "row",
    "Key",
    "size",
    "range",
    "_range",
    "rate",
    "serial",
    "count",
    "a.b",
    "c`d",
]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *[f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS]
    )


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    arrow_table = result_df.toArrow()
    return all(
        set(arrow_table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def spark_hash(*values):
    """Compute Spark's xxhash64 over strings or ``(integer, byte_width)`` pairs."""
    seed = 42
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else value[0].to_bytes(value[1], "little")
        )
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def run_duckdb_query(query: str, folder: str | Path) -> list[tuple]:
    """Run a DuckDB query against the sample Parquet tables in ``folder`` and return its rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(query).fetchall()
