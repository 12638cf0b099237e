"""Check that queries match their reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tableprep.queries import expected
from tableprep.queries.catalog import QUERIES
from tests.awkward_tables import write_edge_case_tables
from tests.support import to_multiset, collect_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, tmp_path_factory) -> Path:
    sample_dir = Path(data_root) / "sf0.001"
    if request.param == "sample":
        return sample_dir
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        write_edge_case_tables(folder)
    else:
        for file in sample_dir.glob("*.parquet"):
            pq.write_table(pq.read_schema(file).empty_table(), folder / file.name)
    return folder


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield (columns, rows) futures for the selected queries, run concurrently as each is small."""

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark, str(folder))
        return result_df.columns, collect_rows(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = {item.callspec.params["name"]: None for item in selected_tests}
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for file in folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        yield connection


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(
    name, results: dict[str, Future], database
):
    columns, rows = results[name].result()
    assert len(set(columns)) == len(columns)
    if name in expected.names():
        expected_result = database.sql(expected.sql(name))
        assert columns == list(expected_result.columns)
        assert to_multiset(rows) == to_multiset(expected_result.fetchall())
