"""Test hard negative mining and lookup-table scoring against brute-force dot products."""

from operator import mul

import numpy as np
import pytest

from orderscope.llm import tiles
from orderscope.llm.four_russians import (
    to_bit_planes,
    lookup_scores,
    build_subset_sum_tables,
)
from orderscope.llm.hard_negatives import mine_hard_negatives
from orderscope.llm.integers import OVERFLOW_SENTINEL
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, rows

LABELLED_VECTOR_SCHEMA = "vec_id long, label int, embedding array<long>"


def reference_triplets(
    vectors, is_anchor, num_positives=5, num_negatives=5, band=(80, 100)
):
    for anchor_id, anchor_label, anchor in filter(
        lambda row: is_anchor(row[0]), vectors
    ):
        candidates = (
            (-sum(map(mul, anchor, vector)), i, label) for i, label, vector in vectors
        )
        ranked = [
            (i, label, -negated_score)
            for negated_score, i, label in sorted(candidates)
            if i != anchor_id
        ]
        for positive_id, _, positive_score in [
            row for row in ranked if row[1] == anchor_label
        ][:num_positives]:
            in_band = [
                row
                for row in ranked
                if band[0] * positive_score <= 100 * row[2] <= band[1] * positive_score
            ]
            hard_negatives = [row for row in in_band if row[1] != anchor_label][
                :num_negatives
            ]
            for rank, (negative_id, _, negative_score) in enumerate(
                hard_negatives, start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@pytest.mark.parametrize("width", [1, 8, 21])
@pytest.mark.parametrize("largest", [1, 129, 10**6, 2**31, 2**63])
def test_lookup_scores_match_exact_dot_products(width, largest):
    matrix = np.random.default_rng(width).integers(-largest, largest, (40, width))
    matrix[:3] = [[-largest], [largest - 1], [0]]
    exact_scores = matrix[:7].astype(object) @ matrix.astype(object).T
    actual = lookup_scores(matrix[:7], to_bit_planes(matrix))
    assert (
        actual.tolist()
        == exact_scores.clip(-OVERFLOW_SENTINEL, OVERFLOW_SENTINEL).tolist()
    )


def test_bit_plane_byte_encodes_subset_of_eight_dimensions():
    planes = to_bit_planes(np.array([[1, 0, 3, -4, 0, 0, 0, 0, 2]]))
    assert planes[:, :, 0].tolist() == [[0b1000, 0], [0b0100, 1], [0b0101, 0]]
    tables = build_subset_sum_tables(
        np.array([[1, 10, 100, 1000, 0, 0, 0, 0, 7]]), len(planes)
    )
    assert tables.shape == (2, 256, 1) and (tables[0, 0b0101, 0], tables[1, 1, 0]) == (
        101,
        7,
    )


@pytest.mark.parametrize(
    "largest, options", [(2, ()), (200, ()), (10**9, (2, 3, (50, 95)))]
)
def test_triplets_match_reference(spark, monkeypatch, largest, options):
    monkeypatch.setattr(tiles, "BLOCK_COMPONENTS", 700)
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest, (600, 11))
    labels = rng.integers(0, 4, 600)
    # A third of the rows share a vector, one label has a single row, and one has just two.
    matrix[200:400], labels[0], labels[5:7] = matrix[200], 8, 9
    vectors = [
        *zip(range(600), labels.tolist(), matrix.tolist()),
        (600, 1, []),
        (605, 2, [1]),
    ]
    invalid_rows = [
        (-5, None, [9]),
        (-10, 1, None),
        (-15, 1, [1, None]),
        (None, 1, [9]),
    ]
    df = with_conflicting_columns(
        create_df(
            spark, LABELLED_VECTOR_SCHEMA, [*vectors, *vectors[:9], *invalid_rows]
        )
    )
    triplets_df = mine_hard_negatives(df.filter("vec_id % 5 = 0"), df, *options)
    expected = sorted(reference_triplets(vectors, lambda i: i % 5 == 0, *options))
    assert rows(triplets_df) == expected and len(expected) > 500


def test_score_band_is_inclusive_and_empty_for_scores_below_zero(spark):
    positives = [(1, "cat", [10]), (2, "cat", [0]), (3, "cat", [-10])]
    negatives = [(100 + score, "dog", [score]) for score in (11, 10, 8, 7, 0, -9, -10)]
    schema = "vec_id long, label string, embedding array<long>"
    anchor_df = create_df(spark, schema, [(0, "cat", [1, 5])])
    assert rows(
        mine_hard_negatives(anchor_df, create_df(spark, schema, positives + negatives))
    ) == [
        (0, 1, 1, 110, 10, 10),
        (0, 1, 2, 108, 10, 8),
        (0, 2, 1, 100, 0, 0),
    ]


def test_returns_no_triplets_without_anchors_positives_or_negatives(spark):
    df = create_df(
        spark, LABELLED_VECTOR_SCHEMA, [(1, 0, [1]), (2, 0, [1]), (3, 1, [1])]
    )
    for predicate in ("false", "vec_id < 3", "vec_id > 1"):
        assert (
            rows(mine_hard_negatives(df.filter(predicate), df.filter(predicate))) == []
        )


def test_raises_when_positive_score_overflows_64_bits(spark):
    df = create_df(
        spark,
        LABELLED_VECTOR_SCHEMA,
        [(1, 0, [2**40]), (2, 0, [2**40]), (3, 1, [2**40])],
    )
    with pytest.raises(Exception, match="score does not fit in 64 bits"):
        mine_hard_negatives(df, df)
