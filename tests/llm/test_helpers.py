"""Test the helpers shared by the corpus operators."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from orderscope.llm import shared_tokens as sharing
from orderscope.llm import stored
from orderscope.llm.components import connected_components
from orderscope.llm.jaccard import build_shingle_sets
from orderscope.llm.numbering import add_global_row_number
from orderscope.llm.sampling import sample_per_label
from orderscope.llm.viterbi import decode_spans
from orderscope.llm.words import Words, slice_by_bytes
from tests.llm.corpora import prose, split_words, create_text_df
from tests.support import create_df, rows, settings

property_test_settings = hypothesis_settings(
    deadline=None, database=None, derandomize=True
)
characters = st.sampled_from("ab \t\n\v\f\r\x00\x1c\u00a0é") | st.characters(
    codec="utf-8"
)


@property_test_settings
@given(st.lists(st.none() | st.text(characters)))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    tokens = list(itertools.chain(*expected))
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == tokens
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * index + "b" + "a" * (99 - index) for index in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_slices_cover_every_row_once_without_splitting_texts():
    texts = pa.array(["a" * 4, None, "b" * 25, "c", "d" * 9, "e"])
    assert slice_by_bytes(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 6)]


@pytest.mark.parametrize("spread, penalty", [(20, 15), (2, 200), (5, 0)])
def test_viterbi_finds_optimal_path_for_each_sequence(spread, penalty):
    offsets = np.cumsum([0, 0, 1, 700, 3, 0, 129, 128])
    scores = np.random.default_rng(1).integers(
        -spread, 1, (offsets[-1], 3), dtype=np.int32
    )
    span_starts, labels = decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff(np.append(span_starts, len(scores))))
    for start, end in itertools.pairwise(offsets):
        best_scores = np.zeros(3, int)
        for row in scores[start:end]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        sequence_path = path[start:end]
        path_score = scores[
            np.arange(start, end), sequence_path
        ].sum() - penalty * np.count_nonzero(np.diff(sequence_path))
        assert path_score == best_scores.max()


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(40)]
    star = [(200, node) for node in range(100, 300)]
    edges_df = create_df(
        spark, "node long, other long", [*chain, *star, (-5, 999), (-5, 999)]
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-5, 999], list(range(41)), list(range(100, 300))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_row_numbering_distributes_large_group_across_tasks(spark):
    group = when(col("id") % 3 > 0, "large").when(col("id") % 2 == 0, "small")
    df = spark.range(6000, numPartitions=4).withColumn("group", group)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(df, "group", [desc("id")])
    assert len(numbered_df.inputFiles()) > 8
    result_rows = numbered_df.collect()
    for name in ("large", "small", None):
        group_rows = sorted(
            (row for row in result_rows if row.group == name), reverse=True
        )
        assert [row.number for row in group_rows] == list(range(len(group_rows)))


def test_samples_are_bounded_deterministic_and_not_skewed_by_duplicates(spark):
    majority_rows = [("a", f"text {i}") for i in range(500)] + [("a", "copy")] * 5000
    df = create_df(
        spark, "label string, text string", [*majority_rows, ("b", "x"), (None, "y")]
    )
    sample = rows(sample_per_label(df, "label", "text", 100))
    assert Counter(label for label, _ in set(sample)) == {"a": 100, "b": 1}
    assert rows(sample_per_label(df.repartition(5), "label", "text", 100)) == sample
    byte_limited_sample = rows(
        sample_per_label(df, "label", "text", 100, enough_bytes=80)
    )
    assert (
        set(byte_limited_sample) < set(sample)
        and 80 <= sum(len(text) for _, text in byte_limited_sample[:-1]) < 88
    )


def test_hot_token_is_detected_as_shared_without_bucket_skew(spark, bucket_loads):
    texts = [f"everywhere own{n} pair{n // 2} {prose(1, n)}" for n in range(4000)]
    bucket_sizes = bucket_loads(sharing, "token")
    df = create_text_df(spark, enumerate(texts))
    shared_df = sharing.find_shared_tokens(
        df, lambda batch: build_shingle_sets(batch["text"], 1), 16000
    )

    result_rows = shared_df.collect()
    token_counts = Counter(word for text in texts for word in text.split())
    assert sum(len(row.tokens) for row in result_rows) == sum(
        n for n in token_counts.values() if n > 1
    )
    assert len({(row.tokens[-1], row.holders[-1]) for row in result_rows}) == 1
    assert max(bucket_sizes) < 1.3 * np.mean(bucket_sizes)


def test_overlapping_writes_restore_shuffle_cleanup_config(spark):
    with settings(spark, {stored._SHUFFLE_CLEANUP_CONF: "false"}):
        first_context = stored._shuffle_cleanup_enabled(spark)
        first_context.__enter__()
        with stored._shuffle_cleanup_enabled(spark):
            first_context.__exit__(None, None, None)
            assert spark.conf.get(stored._SHUFFLE_CLEANUP_CONF) == "true"
        assert spark.conf.get(stored._SHUFFLE_CLEANUP_CONF) == "false"
