"""Nearest neighbour search by inner product, using a block matrix join on int8-quantised vectors.

Within a tile, one matrix product of the quantised codes estimates every pair's score, and the
quantisation residuals bound the error. A pair is pruned if its upper bound is below the query's
k-th best lower bound or its k-th best score from earlier tiles. The remaining pairs are rescored
in double precision from the original vectors. The bounds always hold, so the search is exact.

Null vectors, zero vectors and vectors with a null or non-finite component are excluded. See `tiles`
for the handling of missing or duplicate ids, mismatched dimensions, other columns and empty input.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from orderscope.llm.tiles import Block, Heaps, is_finite_vector, search_top_k

_MAX_QUANTISED_VALUE = 127
_PAIR_BATCH_SIZE = 2**19
# Covers floating-point error in the bounds and in the exact scores.
_TOLERANCE = 1e-9


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` by inner product as `query_id`, `rank`, `vec_id` and `score`."""
    is_valid = is_finite_vector("embedding") & exists("embedding", lambda x: x != 0)
    valid_inputs = queries.filter(is_valid), candidates.filter(is_valid)
    return search_top_k(
        *valid_inputs, k, (quantise, quantise), partial(offer_survivors, k=k), "double"
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> Block:
    """Quantise each vector as `scale` times int8 `codes`; `error` bounds the residual norm."""
    vectors_f64 = vectors.astype(np.float64)
    scale = np.abs(vectors_f64).max(axis=1) / _MAX_QUANTISED_VALUE
    scaled = vectors_f64 / np.where(scale > 0, scale, 1)[:, None]
    codes = np.rint(scaled)
    norm = scale * np.linalg.norm(codes, axis=1)
    return {
        "ids": ids,
        "vectors": vectors,
        "codes": codes.astype(np.int8),
        "scale": scale,
        "length": norm,
        "error": scale * np.linalg.norm(scaled - codes, axis=1) + _TOLERANCE * norm,
    }


def prune_candidates(
    queries: Block, block: Block, k: int, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """For each quantised query, yield the row indices that may reach its top `k` and threshold."""
    # NumPy has no fast integer matmul, but sums of this magnitude are exact in floating point.
    fits_float32 = block["codes"].shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
    codes = block["codes"].astype(np.float32 if fits_float32 else np.float64).T
    error_factors = np.stack([block["error"], block["length"] + block["error"]])
    num_candidates = len(block["ids"])
    kth = max(num_candidates - k, 0)
    batch_size = max(_PAIR_BATCH_SIZE // num_candidates, 1)
    for start in range(0, len(queries["ids"]), batch_size):
        query_batch = {
            name: values[start : start + batch_size] for name, values in queries.items()
        }
        estimate = (query_batch["codes"].astype(codes.dtype) @ codes) * block["scale"]
        estimate *= query_batch["scale"][:, None]
        error_bound = (
            np.column_stack([query_batch["length"], query_batch["error"]])
            @ error_factors
        )
        is_self_match = query_batch["ids"][:, None] == block["ids"]
        lower_bound = estimate - error_bound
        lower_bound[is_self_match] = -np.inf
        lower_bound.partition(kth, axis=1)
        cutoffs = np.maximum(
            lower_bound[:, kth], thresholds[start : start + batch_size]
        )
        yield from map(
            np.flatnonzero,
            (estimate + error_bound >= cutoffs[:, None]) & ~is_self_match,
        )


def offer_survivors(queries: Block, block: Block, heaps: Heaps, k: int) -> None:
    """Compute exact scores for the unpruned candidates and update each query's top-k heap."""
    query_heaps = [heaps[(query_id,)] for query_id in queries["ids"].tolist()]
    candidate_rows = prune_candidates(
        queries, block, k, np.array([heap.threshold for heap in query_heaps])
    )
    for heap, query, rows in zip(query_heaps, queries["vectors"], candidate_rows):
        # Unlike matmul, this gives identical vectors identical scores regardless of row position.
        scores = (block["vectors"][rows] * query.astype(np.float64)).sum(axis=1)
        heap.offer(block["ids"][rows], scores)
