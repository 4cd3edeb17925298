"""Exact integer inner products by table lookups (Arlazarov, Dinic, Kronrod and Faradzhev, 1970).

Each candidate is decomposed into bit planes weighted by powers of two. Every eight dimensions of a
plane are packed into a byte, which acts as a bitmask over those dimensions. With an anchor's 256
subset sums precomputed, its inner product with that part of any candidate takes a single lookup.
"""

import numpy as np

from orderscope.llm.integers import saturate_to_int64

DIMS_PER_GROUP = 8

# Number of scores computed per batch, sized to fit in the CPU cache.
_SCORE_BATCH_SIZE = 2**15


def to_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack vectors into two's complement bit planes: a byte per (plane, dimension group, vector).

    The most significant plane comes first and has negative weight. Uses as few planes as possible.
    """
    num_bits = max(
        int(vectors.max(initial=0)), ~int(vectors.min(initial=0))
    ).bit_length()
    planes = ((vectors >> shift & 1).astype(bool) for shift in range(num_bits, -1, -1))
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little").T for plane in planes]
    )


def build_subset_sum_tables(anchors: np.ndarray, num_planes: int) -> np.ndarray:
    """Precompute subset sums of anchor components, indexed by (dimension group, bitmask, anchor).

    Uses the narrowest dtype that holds any score against candidates with `num_planes` bit planes.
    """
    score_bound = (
        np.abs(anchors.astype(np.float64)).sum(axis=1).max(initial=0) * 2.0**num_planes
    )
    dtype = (
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**63 else object
    )
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % DIMS_PER_GROUP))).astype(
        dtype
    )
    components = padded.T.reshape(-1, DIMS_PER_GROUP, len(anchors))
    tables = np.zeros((len(components), 2**DIMS_PER_GROUP, len(anchors)), dtype)
    for bit in range(DIMS_PER_GROUP):
        tables[:, 2**bit : 2 ** (bit + 1)] = tables[:, : 2**bit] + components[:, [bit]]
    return tables


def lookup_scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute the inner product of each anchor with each candidate encoded by `to_bit_planes`."""
    tables = build_subset_sum_tables(anchors, len(planes))
    batch_size = max(_SCORE_BATCH_SIZE // len(anchors), 1)
    scores = np.zeros((planes.shape[2], len(anchors)), tables.dtype)
    for start in range(0, len(scores), batch_size):
        batch_scores = scores[start : start + batch_size]
        for plane_index, plane in enumerate(planes[:, :, start : start + batch_size]):
            batch_scores <<= 1
            for table, bitmasks in zip(tables, plane):
                batch_scores += table.take(bitmasks, axis=0)
            if plane_index == 0:
                np.negative(batch_scores, out=batch_scores)
    return saturate_to_int64(np.ascontiguousarray(scores.T))
