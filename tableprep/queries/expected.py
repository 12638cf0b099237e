"""Reference DuckDB SQL that independently defines the expected query results.

``sql/<query>.sql`` reads each table through a view of the same name, and may use the common
table expressions in ``sql/shared_views.sql``. Queries that return estimates, samples or
model output have no reference SQL.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS = "shared_views"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}
        - {_SHARED_VIEWS}
    )


def sql(name: str) -> str:
    """Return a self-contained SQL statement for the named query, including the shared CTEs."""
    ctes, query = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8") for stem in (_SHARED_VIEWS, name)
    )
    return f"{ctes}\nSELECT * FROM (\n{query}\n)"
