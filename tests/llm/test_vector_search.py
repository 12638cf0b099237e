import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tableprep.llm import queries
from tableprep.llm.bit_slices import Segment
from tableprep.llm.vector_search import build_index, quantise_vectors, search_top_k
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns
from tests.support import to_multiset, plan_of, collect_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
MAGNITUDES = [0, 1, 130, 2**29]
INVALID_VECTORS = [
    (900, None),
    (901, [None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def brute_force_search(rows, query_rows, k, exclude_own=True):
    def quantised_dot_product(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))

    for query_id, query in query_rows:
        scored = [
            (-quantised_dot_product(query, v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id or not exclude_own
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -score


@settings(deadline=None)
@given(
    st.integers(1, 200),
    st.integers(0, 9),
    st.sampled_from(MAGNITUDES),
    st.integers(1, 9),
)
def test_bit_sliced_top_k_ranks_by_dot_product_then_smallest_id(
    num_rows, num_dims, magnitude, k
):
    rng = np.random.default_rng(num_rows)
    vectors = rng.integers(-magnitude, magnitude + 1, (num_rows, num_dims))
    ids = rng.permutation(num_rows) - 3
    query = rng.integers(-magnitude, magnitude + 1, num_dims)
    segment = Segment.from_bytes(*Segment.of(ids, vectors).to_bytes())
    ranked = sorted(
        (-score, vec_id) for vec_id, score in zip(ids, vectors @ query) if vec_id != 0
    )
    assert sorted(segment.top(query, k, without=0)) == sorted(
        (b, -a) for a, b in ranked[:k]
    )


@pytest.mark.parametrize("block_components", [300, 2**21])
def test_edge_case_vectors_match_brute_force_for_any_block_size(
    spark, block_components
):
    rng = random.Random(1)
    rows = [(n, [rng.gauss(0, 0.3) for _ in range(6)]) for n in range(-20, 150)]
    rows += [(n, [0.5] * 6) for n in range(200, 300)] + rows[:25]
    rows += [(400, []), (410, [-1e-9, 9e3]), (420, [0.1] * 2000), (0, [1.0, -1.0])]
    rows += [(2**63 - 1, [2.0] * 6), (-(2**63), [-0.0] * 6)]
    input_df = with_conflicting_columns(
        table(spark, rows + INVALID_VECTORS, VECTORS_SCHEMA)
    ).repartition(3)
    vectors_df = quantise_vectors(
        input_df.withColumns(dict.fromkeys(["score", "components"], F.lit("mine")))
    )
    index_df = build_index(vectors_df, block_components)
    result_df = search_top_k(
        index_df,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        block_components=block_components,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_search(rows, [row for row in rows if row[0] % 10 == 0], 5)
    )
    assert "Cartesian" not in plan_of(result_df) and "Broadcast" not in plan_of(
        result_df
    )


def test_stored_index_returns_all_rows_for_new_query_when_fewer_than_k(spark, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    query_rows = [(1, [0.5, 0.25])]
    build_index(quantise_vectors(table(spark, rows, VECTORS_SCHEMA))).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    result_df = search_top_k(
        index_df,
        quantise_vectors(table(spark, query_rows, VECTORS_SCHEMA)),
        exclude_own=False,
    )
    assert sorted(collect_rows(result_df)) == [(1, 1, 1, 32768), (1, 2, 2, 16384)]


def test_duplicate_rows_are_distributed_across_blocks(spark):
    index_df = build_index(
        quantise_vectors(table(spark, [(7, [0.5] * 9)] * 1000, VECTORS_SCHEMA)), 1000
    )
    block_sizes = [len(ids) // 8 for (ids,) in collect_rows(index_df, "ids")]
    assert sum(block_sizes) == 1000 and max(block_sizes) < 120


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = quantise_vectors(table(spark, rows, VECTORS_SCHEMA))
    assert search_top_k(build_index(vectors_df), vectors_df).count() == 0


@pytest.mark.parametrize("size", [1e30, 1e10])
def test_raises_on_int64_overflow(spark, size):
    with pytest.raises(PySparkException, match="too large"):
        vectors_df = quantise_vectors(
            table(spark, [(0, [size]), (1, [size])], VECTORS_SCHEMA)
        )
        search_top_k(build_index(vectors_df), vectors_df).collect()


def test_nearest_vectors_matches_reference_sql_on_sample_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result_df = queries.nearest_vectors(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_multiset(result_df) == to_multiset(
        run_duckdb_query(queries.NEAREST_VECTORS_SQL, data_dir)
    )
