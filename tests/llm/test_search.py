"""Test nearest-neighbour and top-k inner product search against brute-force scoring."""

import math
import re
from collections import defaultdict
from operator import mul

import numpy as np
import pytest

from orderscope.llm import tiles, top_k
from orderscope.llm.integers import quantise_vector
from orderscope.llm.neighbours import nearest_neighbours, quantise, prune_candidates
from orderscope.llm.top_k import top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows

FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<float>"
INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
INVALID_VECTORS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [math.nan]),
    (-40, [math.inf]),
    (None, [9.0]),
]


def brute_force_top_k(vectors, is_query, k):
    for query_id, query in vectors:
        if is_query(query_id):
            scored = [
                (sum(map(mul, query, vector)), -i)
                for i, vector in vectors
                if i != query_id
            ]
            for rank, (score, negated_id) in enumerate(
                sorted(scored, reverse=True)[:k], start=1
            ):
                yield query_id, rank, -negated_id, score


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_COMPONENTS", 400)


def test_neighbours_match_brute_force(spark, small_blocks):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 8)) * rng.lognormal(0, 1, (300, 1))
    matrix[100:160] = matrix[100] * 5
    matrix[200:260] = matrix[200] * 5 + rng.normal(0, 1e-4, (60, 8))
    extreme_vectors = [(300, [2.0**100]), (305, [0.0, 2.0**-140])]
    vectors = [*enumerate(matrix.astype(np.float32).tolist()), *extreme_vectors]
    df = create_df(
        spark,
        FLOAT_VECTOR_SCHEMA,
        [*vectors, *vectors[:9], *INVALID_VECTORS, (-50, [0.0]), (-60, [])],
    )
    df = with_conflicting_columns(df)
    result = nearest_neighbours(df.filter("vec_id % 5 = 0"), df, k=20)
    assert_same_rows(
        result.collect(), brute_force_top_k(vectors, lambda i: i % 5 == 0, 20)
    )


@pytest.mark.parametrize("largest", [2, 300, 10**6, 10**9])
def test_top_scores_match_brute_force(spark, small_blocks, largest):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest, (300, 6)) * (rng.random((300, 6)) < 0.6)
    matrix[100:200] = matrix[100]
    vectors = [*enumerate(matrix.tolist()), (300, [0] * 6), (304, [1])]
    invalid_rows = [(-4, None), (-8, [1, None]), (None, [1])]
    df = with_conflicting_columns(
        create_df(spark, INTEGER_VECTOR_SCHEMA, [*vectors, *vectors[:9], *invalid_rows])
    )
    result = top_inner_products(df.filter("vec_id % 4 = 0"), df, k=5, block_documents=4)
    assert_same_rows(
        result.collect(), brute_force_top_k(vectors, lambda i: i % 4 == 0, 5)
    )


def test_large_magnitude_vectors_fail_only_when_a_returned_score_overflows(spark):
    floats = [(0, [0.5, 0.25]), (1, [2e7, 0]), (2, [0.1, 0.1]), (50, [0, 2e7])]
    scaled = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in floats
    ]
    cancelling = [
        (0, [2**62, 2**62]),
        (1, [2**62, 1 - 2**62]),
        (2, [0, 0]),
        (3, [-(2**62), 0]),
    ]
    for vectors, k in ((scaled, 5), (cancelling, 2)):
        df = create_df(spark, INTEGER_VECTOR_SCHEMA, vectors)
        result = top_inner_products(df.filter("vec_id % 50 = 0"), df, k)
        assert rows(result) == list(
            brute_force_top_k(vectors, lambda i: i % 50 == 0, k)
        )
    with pytest.raises(Exception, match="score does not fit in 64 bits"):
        top_inner_products(df.filter("vec_id = 0"), df, 3).collect()


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_blocks_are_stored_once_and_only_result_lists_are_shuffled(
    spark, small_blocks, writes, search
):
    matrix = np.random.default_rng(0).integers(1, 9, (150, 8))
    df = create_df(spark, INTEGER_VECTOR_SCHEMA, enumerate(matrix.tolist()))
    assert search(df, df, 2).count() == 300
    scans = [write for write in writes if "Coalesce" in write.plan]
    assert len(scans) > 1 and len({frozenset(scan.inputs) for scan in scans}) == 1
    assert all(
        re.findall(r"Exchange \w+\((\w+)", scan.plan) == ["name"] for scan in scans
    )


def test_kth_score_threshold_carries_over_to_next_index(monkeypatch):
    visited_counts = []
    original_best_rows = top_k.best_rows

    def best_rows_spy(*args):
        visited_counts.append((result := original_best_rows(*args))[2])
        return result

    monkeypatch.setattr(top_k, "best_rows", best_rows_spy)
    matrix = np.random.default_rng(0).integers(1, 10, (800, 4))
    query = tiles.plain_block(np.array([-1]), matrix[:1])
    heaps = defaultdict(lambda: tiles.TopKHeap(5))
    for start_id, vectors in ((0, 2 * matrix), (800, matrix)):
        top_k.offer_best(
            query, top_k.block_index(start_id + np.arange(800), vectors, 8), heaps, 5
        )
    assert visited_counts[0] > 0 and visited_counts[1] == 0


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_few_or_no_candidates(spark, search):
    df = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [1, 2]), (2, [-3, 1])])
    empty_df = df.limit(0)
    one_row_df = df.filter("vec_id = 1")
    assert rows(search(df, df, 5)) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    for queries, candidates in [
        (one_row_df, one_row_df),
        (df, empty_df),
        (empty_df, empty_df),
    ]:
        assert search(queries, candidates, 5).collect() == []


def test_quantise_vector_rounds_down_and_returns_null_for_invalid_vectors(spark):
    df = create_df(
        spark, FLOAT_VECTOR_SCHEMA, [(1, [0.5, -0.001, 0.999]), *INVALID_VECTORS[:4]]
    )
    actual = [
        vector for (vector,) in df.select(quantise_vector("embedding", 256)).collect()
    ]
    assert actual == [[128, -1, 255], None, None, None, None]


def test_error_bounds_prune_most_candidates():
    matrix = np.random.default_rng(0).normal(size=(5000, 64))
    block = quantise(np.arange(5000), matrix)
    queries = quantise(np.arange(50), matrix[:50])
    assert block["codes"].dtype == np.int8
    initial_candidates = prune_candidates(queries, block, 20, np.full(50, -math.inf))
    assert all(20 <= len(candidates) <= 60 for candidates in initial_candidates)
    third_best = np.sort(matrix[:50] @ matrix[50:].T)[:, -3]
    assert all(
        3 <= len(candidates) < 12
        for candidates in prune_candidates(queries, block, 20, third_best)
    )


@pytest.mark.parametrize("kind", ["sparse", "identical"])
def test_upper_bounds_prune_most_blocks(kind):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 100, (8000, 500)) * (rng.random((8000, 500)) < 0.01)
    if kind == "identical":
        matrix[:] = matrix[0]
    index = top_k.block_index(np.arange(8000), matrix, 8)
    (bounds,) = top_k.block_upper_bounds(matrix[:1], index)
    top_rows, _, visited_count = top_k.best_rows(
        matrix[0], bounds, index["forward"], np.ones(8000, bool), 5
    )
    assert (
        top_rows.tolist() == np.argsort(-matrix @ matrix[0], kind="stable")[:5].tolist()
    )
    assert visited_count <= 80
