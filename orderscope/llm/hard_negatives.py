"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores close to a positive. All scores are
exact and computed with `four_russians` lookups; candidates are stored only as packed bit planes.
The first scan finds each anchor's positives, each of which defines a score band. The second scan
keeps the top-scoring rows with other labels within that band. Rows above the band are skipped
because they are likely to be mislabelled.

- Rows with a null label, vector or vector component are ignored. A zero vector scores 0.
- Results are ranked by descending score, with ties broken by ascending id.
- An anchor with no positives, or a positive with no candidates in its band, yields no rows. A
  score below zero has an empty band.
- Vectors may have any dimension and magnitude. The job fails if a positive's score overflows 64 bits.
- See `tiles` for the handling of null and duplicate ids, mismatched dimensions and empty input.
  Only `vec_id`, `label` and `embedding` are read.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, forall, isnotnull, struct

from orderscope.llm.arrays import counts_to_offsets
from orderscope.llm.four_russians import DIMS_PER_GROUP, to_bit_planes, lookup_scores
from orderscope.llm.integers import fitting
from orderscope.llm.tiles import (
    Block,
    Heaps,
    Vectors,
    build_candidate_blocks,
    iter_query_blocks,
    search_tiles,
)

NUM_POSITIVES = 5
NUM_NEGATIVES = 5
BAND_PERCENT = (80, 100)

# Limits on the lookup table entries and scores per batch of anchors.
_MAX_LOOKUP_ENTRIES = 2**18
_SCORE_BATCH_SIZE = 2**21


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    band_percent: tuple[int, int] = BAND_PERCENT,
) -> DataFrame:
    """Build training triplets from rows with a `vec_id`, a `label` and an integer `embedding`.

    An anchor's positives are the other rows with the same label and the highest inner products.
    Each positive gets up to `num_negatives` negatives that score within `band_percent` (inclusive)
    of its own score. Returns `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`,
    `positive_score` and `negative_score`.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= band_percent[0] < band_percent[1]
    ):
        raise ValueError(
            "Ask for at least one positive and one negative, within a rising band"
        )
    anchor_vectors = _to_labelled_vectors(anchors)
    candidate_vectors = _to_labelled_vectors(candidates)
    candidate_blocks = build_candidate_blocks(candidate_vectors, _build_candidate_block)

    query_blocks = iter_query_blocks(
        anchor_vectors, candidate_vectors.width, num_positives, _build_anchor_block
    )
    positives = search_tiles(
        query_blocks, candidate_blocks, num_positives, _offer_positives, "long"
    )
    positive = struct("vec_id", fitting(col("score")).alias("score"))
    positives_by_anchor = (
        positives.filter(col("score") >= 0)
        .groupBy("query_id")
        .agg(collect_list(positive))
    )
    anchors_with_positives = anchor_vectors.table.join(
        positives_by_anchor.toDF("vec_id", "positives"), "vec_id"
    )

    queries = Vectors(anchors_with_positives, anchor_vectors.rows, anchor_vectors.width)
    query_blocks = iter_query_blocks(
        queries,
        candidate_vectors.width,
        num_positives * num_negatives,
        _build_anchor_positive_block,
    )
    search_fn = partial(_offer_negatives, band_percent=band_percent)
    key_cols = ("anchor_id", "positive_id", "positive_score")
    return search_tiles(
        query_blocks, candidate_blocks, num_negatives, search_fn, "long", key_cols
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        fitting(col("score")).alias("negative_score"),
    )


def _to_labelled_vectors(df: DataFrame) -> Vectors:
    projected = df.select("vec_id", "embedding", col("label").cast("string"))
    return Vectors.of(projected.filter(forall("embedding", isnotnull)), "label")


def _build_candidate_block(
    ids: np.ndarray, vectors: np.ndarray, labels: pa.Array
) -> Block:
    return {
        "ids": ids,
        "planes": to_bit_planes(vectors),
        "labels": np.array(labels.to_pylist()),
    }


def _build_anchor_block(
    ids: np.ndarray, vectors: np.ndarray, labels: pa.Array
) -> Block:
    return {"ids": ids, "vectors": vectors, "labels": np.array(labels.to_pylist())}


def _build_anchor_positive_block(
    ids: np.ndarray, vectors: np.ndarray, labels: pa.Array, found: pa.Array
) -> Block:
    """Build an anchor block with (id, score) rows in `positives`, sliced per anchor by `offsets`."""
    positives = np.column_stack(
        [field.to_numpy() for field in found.flatten().flatten()]
    )
    offsets = counts_to_offsets(found.value_lengths().to_numpy())
    return _build_anchor_block(ids, vectors, labels) | {
        "positives": positives,
        "offsets": offsets,
    }


def _score_candidates(
    anchors: Block, block: Block, same_label: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's row index with the ids and scores of same- or different-label candidates."""
    unique_labels, candidate_codes = np.unique(block["labels"], return_inverse=True)
    positions = np.searchsorted(unique_labels, anchors["labels"]).clip(
        max=len(unique_labels) - 1
    )
    anchor_codes = np.where(
        unique_labels[positions] == anchors["labels"], positions, -1
    )
    num_groups = block["planes"].shape[1]
    batch_size = max(
        min(
            _MAX_LOOKUP_ENTRIES // (num_groups * 2**DIMS_PER_GROUP),
            _SCORE_BATCH_SIZE // len(candidate_codes),
        ),
        1,
    )
    # Sort anchors by label so that each batch has few candidate positives to score.
    order = np.argsort(anchor_codes, kind="stable")
    for batch_rows in np.split(order, range(batch_size, len(order), batch_size)):
        selection = (
            np.isin(candidate_codes, anchor_codes[batch_rows])
            if same_label
            else slice(None)
        )
        ids = block["ids"][selection]
        label_codes = candidate_codes[selection]
        scores = lookup_scores(
            anchors["vectors"][batch_rows], block["planes"][:, :, selection]
        )
        for row, row_scores in zip(batch_rows.tolist(), scores):
            eligible = ((label_codes == anchor_codes[row]) == same_label) & (
                ids != anchors["ids"][row]
            )
            yield row, ids[eligible], row_scores[eligible]


def _offer_positives(anchors: Block, block: Block, heaps: Heaps) -> None:
    for row, ids, scores in _score_candidates(anchors, block, same_label=True):
        heap = heaps[(int(anchors["ids"][row]),)]
        meets_threshold = scores >= heap.threshold
        heap.offer(ids[meets_threshold], scores[meets_threshold])


def _offer_negatives(
    anchors: Block, block: Block, heaps: Heaps, band_percent: tuple[int, int]
) -> None:
    offsets = anchors["offsets"]
    for row, ids, scores in _score_candidates(anchors, block, same_label=False):
        for positive_id, positive_score in anchors["positives"][
            offsets[row] : offsets[row + 1]
        ].tolist():
            heap = heaps[int(anchors["ids"][row]), positive_id, positive_score]
            min_score = -(-band_percent[0] * positive_score // 100)
            max_score = band_percent[1] * positive_score // 100
            in_range = (scores >= max(min_score, heap.threshold)) & (
                scores <= max_score
            )
            heap.offer(ids[in_range], scores[in_range])
