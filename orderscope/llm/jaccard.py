"""Near-duplicate detection using the Jaccard similarity of word shingle sets.

A document's set contains its distinct n-grams of `shingle_words` words, after ASCII lowercasing. A
shorter document uses its entire word sequence as a single shingle. Shingles are compared by 64-bit
hash; otherwise the join is exact, and no pairs are lost to sampling or caps.

- Null or blank text has an empty set and matches nothing.
- A row with a null `doc_id` matches nothing and gets a null class id.
- Rows with duplicate ids are treated separately. Empty input yields empty results.
- Only `doc_id` and `text` are read. Long texts are never truncated.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
    xxhash64,
)

from orderscope.llm.arrays import counts_to_offsets, concat_ranges, mix64, segment_sums
from orderscope.llm.columns import stash_columns, restore_columns
from orderscope.llm.components import connected_components
from orderscope.llm.shared_tokens import (
    TokenSets,
    deduplicate_token_lists,
    find_shared_tokens,
)
from orderscope.llm.stored import broadcast_if_small, store
from orderscope.llm.token_groups import (
    find_similar_pairs,
    prepare_joinable_sets,
    find_spanning_edges,
)
from orderscope.llm.words import Words, ngram_hashes, split_batches
from orderscope.llm.workers import limit_arrow_batch_size
from orderscope.operators.joins import find_hot_keys, join_dimension, salted_lookup

THRESHOLD = 0.75
SHINGLE_WORDS = 5

# Documents with identical shingle sets share this key and are compared only once.
_SET_KEY = ["set_id", "size"]


class JaccardJoin(NamedTuple):
    """Result of `jaccard_join`.

    `pairs`: similar representatives as `doc_id`, `other_id` (the larger id) and `similarity`.
    `members`: each row's `doc_id` and `representative_id`, the smallest id with an identical set.
    """

    pairs: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> JaccardJoin:
    """Find all similar pairs of distinct sets and map each document to its set's representative."""
    exact_threshold = _to_exact_fraction(threshold)
    doc_sets, sets = _shingle_documents(docs, exact_threshold, shingle_words)
    representatives = store(_get_representative_ids(doc_sets))
    node_lookup = join_dimension(sets, representatives, _SET_KEY).select(
        "node", "first_id"
    )
    edges = store(find_similar_pairs(sets, exact_threshold))
    with_first_id = salted_lookup(edges, node_lookup, "node", spread_by="other")
    other_lookup = node_lookup.toDF("other", "second_id")
    hot_keys = find_hot_keys(edges, "other")
    pairs = salted_lookup(
        with_first_id, other_lookup, "other", spread_by="node", hot=hot_keys
    ).select(
        least("first_id", "second_id").alias("doc_id"),
        greatest("first_id", "second_id").alias("other_id"),
        "similarity",
    )
    members = _add_class_id(doc_sets, representatives).select("doc_id", "class_id")
    return JaccardJoin(pairs, members.toDF("doc_id", "representative_id"))


def jaccard_components(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id)."""
    return _assign_components(docs, threshold, shingle_words).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        col("class_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    key_cols = ["doc_id", "text_id"]
    labelled = _assign_components(docs, threshold, shingle_words).dropna(
        subset=["doc_id"]
    )
    counts = labelled.groupBy(
        *key_cols, (col("doc_id") == col("class_id")).alias("first")
    ).count()
    duplicates = broadcast_if_small(counts.filter(~col("first") | (col("count") > 1)))
    repeated_representatives = duplicates.filter("first")

    keyed = stash_columns(
        docs, doc_id=col("doc_id").cast("long"), text_id=xxhash64("text")
    )
    deduplicated = join_dimension(keyed, duplicates, key_cols, "left_anti")
    if not repeated_representatives.isEmpty():
        representatives = join_dimension(
            keyed, repeated_representatives, key_cols, "left_semi"
        ).dropDuplicates(key_cols)
        deduplicated = deduplicated.unionByName(representatives)
    return restore_columns(deduplicated, docs)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> TokenSets:
    """Build each text's set of shingle hashes, identified by a hash of the whole set."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.counts
    # Zero-pad each text so that one shorter than `shingle_words` still forms a full shingle.
    padded_offsets = counts_to_offsets(word_counts + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    hashes = ngram_hashes(padded, shingle_words)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    tokens, offsets = deduplicate_token_lists(hashes, counts_to_offsets(shingle_counts))
    return TokenSets(mix64(segment_sums(tokens, offsets)), tokens, offsets)


def _to_exact_fraction(threshold: float) -> Fraction:
    """Convert the threshold to its intended fraction so that pairs exactly at it still match."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _shingle_documents(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the contents of the sets that may have a match."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)

    def shingle_batch(batch: pa.RecordBatch) -> TokenSets:
        return build_shingle_sets(batch["text"], shingle_words)

    def compute_set_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_batch(batch)
            sizes = np.diff(sets.offsets).astype(np.int32)
            columns = [batch["doc_id"], batch["text_id"], sets.ids, sizes]
            yield pa.record_batch(columns, ["doc_id", "text_id", *_SET_KEY])

    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_id"), "text"
    )
    doc_sets = store(
        texts.mapInArrow(
            compute_set_keys, "doc_id long, text_id long, set_id long, size int"
        )
    )
    total_shingles = doc_sets.agg(F.sum("size")).first()[0] or 0
    shared_tokens = find_shared_tokens(
        texts.dropna(subset=["doc_id"]).select("text"), shingle_batch, total_shingles
    )
    return doc_sets, prepare_joinable_sets(shared_tokens, threshold)


def _get_representative_ids(doc_sets: DataFrame) -> DataFrame:
    return (
        doc_sets.filter(col("size") > 0)
        .groupBy(*_SET_KEY)
        .agg(F.min("doc_id").alias("first_id"))
    )


def _add_class_id(doc_sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Add `class_id`: the `first_id` of the row's set, falling back to the row's `doc_id`."""
    class_id = when(isnotnull("doc_id"), coalesce("first_id", "doc_id"))
    joined = salted_lookup(
        doc_sets, representatives, "set_id", "left", spread_by="doc_id", within=["size"]
    )
    return joined.withColumn("class_id", class_id)


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    exact_threshold = _to_exact_fraction(threshold)
    doc_sets, sets = _shingle_documents(docs, exact_threshold, shingle_words)
    labels = connected_components(find_spanning_edges(sets, exact_threshold))
    components = sets.join(labels, "node").select(*_SET_KEY, "component")
    representatives = store(
        _get_representative_ids(doc_sets).join(components, _SET_KEY, "left")
    )
    connected = representatives.dropna(subset=["component"])
    isolated = representatives.filter(isnull("component"))
    min_ids = connected.groupBy("component").agg(F.min("first_id").alias("first_id"))
    relabelled = salted_lookup(
        connected.drop("first_id"), min_ids, "component", spread_by="set_id"
    )
    return _add_class_id(doc_sets, relabelled.unionByName(isolated).drop("component"))
