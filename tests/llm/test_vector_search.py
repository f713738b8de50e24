"""Test that branch-and-bound vector search exactly matches brute-force search."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from tellerlake.llm.vector_search import quantize, find_top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, evaluate, create_df, physical_plan

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    results = []
    for query_id, query in drop_nulls(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in drop_nulls(candidates)
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def search(spark, queries, candidates, k, **options):
    input_dfs = [
        with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
        for rows in (queries, candidates)
    ]
    return find_top_inner_products(*input_dfs, k, **options)


@pytest.mark.parametrize(
    ("spread", "dimensions", "tile_values"),
    [(256, 70, 1 << 20), (256, 40, 1000), (1, 5, 2000)],
)
def test_top_k_matches_brute_force(spark, spread, dimensions, tile_values):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (1500, dimensions)) // (
        1 + np.arange(dimensions) // 16
    )
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(1500).tolist(), vectors.tolist()))
    result_df = search(spark, rows[::37], rows, 5, tile_values=tile_values)
    assert_same_rows(result_df, brute_force_top_k(rows[::37], rows, 5))
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)


def test_handles_edge_case_rows_and_scores_beyond_float_precision(spark):
    large_value = 2**30
    rows = [
        (1, [large_value, 1]),
        (1, [large_value, 1]),
        (2, None),
        (None, [9, 9]),
        (3, [1, None]),
        (4, []),
    ]
    rows += [(-5, [0, -1, 7]), (6, [-3])] + [
        (10 + offset, [large_value, offset]) for offset in range(60)
    ]
    for k in (3, 100):
        assert_same_rows(
            search(spark, rows[:9], rows, k), brute_force_top_k(rows[:9], rows, k)
        )


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        search(spark, [], [(1, [1])], 5).collect()
        == search(spark, [(1, [1])], [], 5).collect()
        == []
    )


def test_int64_score_overflow_raises(spark):
    with pytest.raises(PythonException, match="64 bits"):
        search(spark, [(1, [2**40])], [(2, [2**40])], 1).collect()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    quantized = evaluate(
        spark, lambda vector: quantize(vector, 256), "array<float>", vectors
    )
    assert quantized == [(128, -1), (), *[None] * 4]
