"""Exact top-k search over integer vectors using block-max pruning (Mallia et al., 2024).

Each dimension is a term. Documents are split into blocks of short id ranges. Each block stores the
maximum weight of every term, and the minimum for queries with a negative weight on that term. These
give an upper bound on the block's scores. A query scores blocks through their forward index in
descending order of that bound, and stops once no block can displace its k-th result. Pruning is
most effective for sparse vectors or similar vectors with adjacent ids, and least for dense random
vectors.

The k-th score carries over between indexes, so later indexes are pruned from the start.

Null vectors and vectors with a null component are dropped. All others are included regardless of
length, and a zero vector scores 0. The job fails only if a score in the result overflows 64 bits.
See `tiles` for the handling of null and duplicate ids, mismatched lengths, extra columns and empty
tables.
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, isnotnull

from orderscope.llm.integers import fitting, saturate_to_int64
from orderscope.llm.tiles import Block, Heaps, plain_block, search_top_k

BLOCK_DOCUMENTS = 8

# Blocks are scored in batches of increasing size to amortise NumPy call overhead.
_GROWTH_FACTOR = 3
_BOUNDS_PER_BATCH = 2**20
_EXACT_INTEGER_LIMITS = {
    np.float32: 2**24,
    np.float64: 2**52,
    np.int64: 2**62,
    object: math.inf,
}


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each query's top `k` integer inner products: `query_id`, `rank`, `vec_id`, `score`."""
    valid_dfs = (
        df.filter(forall("embedding", isnotnull)) for df in (queries, candidates)
    )
    indexers = plain_block, partial(block_index, block_documents=block_documents)
    top_k_df = search_top_k(*valid_dfs, k, indexers, partial(offer_best, k=k), "long")
    return top_k_df.withColumn("score", fitting(col("score")))


def block_index(ids: np.ndarray, vectors: np.ndarray, block_documents: int) -> Block:
    """Build each block's `forward` index in the smallest dtype, with its max and min term weights."""
    downcast = vectors.astype(
        np.min_scalar_type(min(int(vectors.min()), ~int(vectors.max()), -1))
    )
    padded = np.pad(downcast, ((0, -len(ids) % block_documents), (0, 0)), mode="edge")
    forward = padded.reshape(-1, block_documents, vectors.shape[1])
    return {
        "ids": ids,
        "forward": forward,
        "highest": forward.max(1),
        "lowest": forward.min(1),
    }


def block_upper_bounds(queries: np.ndarray, index: Block) -> Iterator[np.ndarray]:
    """For each query, yield an upper bound on the document scores in each block."""
    extrema = np.hstack([index["highest"], index["lowest"]]).astype(np.float64).T
    rounding_error = np.abs(extrema).max() * len(extrema) * np.finfo(np.float64).eps
    batch_size = max(_BOUNDS_PER_BATCH // extrema.shape[1], 1)
    for start in range(0, len(queries), batch_size):
        weights = queries[start : start + batch_size].astype(np.float64)
        bounds = np.hstack([weights.clip(min=0), weights.clip(max=0)]) @ extrema
        # The rounding margin is 0 unless the sums are too large to represent exactly in float64.
        yield from bounds + np.floor(
            rounding_error * np.abs(weights).sum(axis=1, keepdims=True)
        )


def best_rows(
    query: np.ndarray,
    bounds: np.ndarray,
    forward: np.ndarray,
    eligible: np.ndarray,
    k: int,
    threshold: float = -math.inf,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query's top `k` `eligible` rows, their scores and the number of blocks scored.

    Blocks with an upper bound below `threshold` are skipped.
    """
    block_documents = forward.shape[1]
    rows = np.zeros(0, np.int64)
    scores = np.zeros(0, np.int64)
    candidate_blocks = np.flatnonzero(bounds >= threshold)
    pending = candidate_blocks[np.argsort(-bounds[candidate_blocks], kind="stable")]
    num_scored = 0
    while len(pending):
        batch_size = max(k, _GROWTH_FACTOR * num_scored)
        blocks = pending[:batch_size]
        pending = pending[batch_size:]
        num_scored += len(blocks)
        new_rows = (
            blocks[:, None] * block_documents + np.arange(block_documents)
        ).ravel()
        new_scores = saturate_to_int64(
            forward[blocks].reshape(len(new_rows), -1) @ query
        )
        is_candidate = eligible[new_rows]
        if len(rows) == k:
            is_candidate &= new_scores >= scores[-1]
        rows = np.append(rows, new_rows[is_candidate])
        scores = np.append(scores, new_scores[is_candidate])
        top_indices = np.lexsort((rows, -scores))[:k]
        rows = rows[top_indices]
        scores = scores[top_indices]
        if len(rows) == k:
            # Ties go to the lower row, so keep a block that can at best tie only if it starts
            # before the k-th result.
            margin = bounds[pending] - scores[-1]
            pending = pending[
                (margin > 0) | ((margin == 0) & (pending * block_documents < rows[-1]))
            ]
    return rows, scores, num_scored


def offer_best(queries: Block, index: Block, heaps: Heaps, k: int) -> None:
    """Update each query's heap with the documents in `index` that can still enter its top `k`."""
    ids, vectors = index["ids"], queries["vectors"]
    # Floating-point arithmetic is much faster than integer, and exact while sums fit its precision.
    max_abs_weight = max(-int(index["lowest"].min()), int(index["highest"].max()))
    max_abs_scores = max_abs_weight * np.abs(vectors.astype(np.float64)).sum(axis=1)
    cast_forward_index = cache(index["forward"].astype)
    eligible = np.zeros(index["forward"].shape[0] * index["forward"].shape[1], bool)
    for row, bounds in enumerate(block_upper_bounds(vectors, index)):
        exact_dtype = next(
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if max_abs_scores[row] < limit
        )
        query = vectors[row].astype(exact_dtype)
        query_id = int(queries["ids"][row])
        eligible[: len(ids)], heap = ids != query_id, heaps[(query_id,)]
        rows, scores, _ = best_rows(
            query, bounds, cast_forward_index(exact_dtype), eligible, k, heap.threshold
        )
        heap.offer(ids[rows], scores)
