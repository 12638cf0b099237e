import random
from fractions import Fraction
from itertools import permutations

import duckdb

from tableprep.operators.references import find_inclusion_dependencies, find_orphans
from tableprep.queries.profiling import suggest_foreign_keys
from tests.support import to_multiset, plan_of, collect_rows, table

PARENT_SCHEMA = "id bigint, `a.b` string, price double, nothing int"
CHILD_SCHEMA = "parent tinyint, code string, digits string, count int"


def compare_columns_in_duckdb(tables, min_coverage):
    """Yield expected inclusion dependencies by comparing each column pair separately in DuckDB."""
    with duckdb.connect() as connection:
        columns = []
        for name, df in tables.items():
            connection.register(name, df.toArrow())
            columns += [
                (name, c, dtype == "string")
                for c, dtype in df.dtypes
                if dtype != "double"
            ]
        for child, parent in permutations(columns, 2):
            if child[2] != parent[2]:
                continue
            child_sql, parent_sql = (
                f'SELECT "{n}" AS v FROM {t} WHERE v NOTNULL'
                for t, n, _ in (child, parent)
            )
            orphans_sql = f"{child_sql} EXCEPT {parent_sql}"
            queries = [
                f"{child_sql} GROUP BY v",
                orphans_sql,
                f"{child_sql} AND v IN ({orphans_sql})",
                f"{parent_sql} GROUP BY v",
                parent_sql,
            ]
            counts = [
                connection.sql(f"SELECT count(*) FROM ({query})").fetchall()[0][0]
                for query in queries
            ]
            if counts[0] and Fraction(counts[0] - counts[1], counts[0]) >= min_coverage:
                yield *child[:2], *parent[:2], *counts[:4], counts[3] == counts[4]


def test_inclusion_dependencies_match_pairwise_comparison_with_one_scan_per_table(
    spark, tmp_path
):
    rng = random.Random(2)
    codes = ["", " ", "a", "A", "a ", "\xe9", "x" * 99, "x" * 100, "1", "2"]
    parents = [(n, code, float(n), None) for n, code in enumerate(codes)]
    children = [
        (
            rng.choice([*range(1, 11), None]),
            rng.choice([*codes, "é"]),
            f"{n % 2 + 1}",
            n % 12,
        )
        for n in range(300)
    ]
    tables = {
        "p": (parents, PARENT_SCHEMA),
        "c": (children, CHILD_SCHEMA),
        "e": ([], PARENT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(str(tmp_path / name))
        tables[name] = spark.read.parquet(str(tmp_path / name))
    assert plan_of(find_inclusion_dependencies(tables)).count("FileScan") == 3
    for min_coverage in (Fraction(9, 10), Fraction(1, 100), Fraction(1)):
        assert to_multiset(
            find_inclusion_dependencies(tables, min_coverage)
        ) == to_multiset(compare_columns_in_duckdb(tables, min_coverage))

    orphans = [row for row in children if row[0] == 10]
    assert ("c", "parent", "p", "id", 10, 1, len(orphans), 10, True) in to_multiset(
        find_inclusion_dependencies(tables)
    )
    assert to_multiset(
        find_orphans(tables["c"], "parent", tables["p"], "id")
    ) == to_multiset(orphans)
    assert find_inclusion_dependencies({"p": tables["p"].select("price")}).count() == 0


def test_suggests_sample_foreign_keys_without_false_positives(spark, data_root):
    result_df = suggest_foreign_keys(spark, f"{data_root}/sf0.01")
    assert dict(collect_rows(result_df, "child_column", "parent_column")) == {
        "l_orderkey": "o_orderkey",
        "l_partkey": "p_partkey",
        "l_suppkey": "s_suppkey",
        "o_custkey": "c_custkey",
        "c_nationkey": "n_nationkey",
        "s_nationkey": "n_nationkey",
        "n_regionkey": "r_regionkey",
    }
