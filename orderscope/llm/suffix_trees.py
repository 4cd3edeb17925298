"""Find maximal repeats using prefix-partitioned suffix trees (based on Mansour et al., 2011).

The word-level suffix tree of a corpus is far too large for one task, but the subtree under each
prefix can be built independently. Prefixes are extended until they match few enough suffixes, the
subtrees are partitioned into groups that fit in memory, and each task builds one group's subtrees.

Trees are truncated at the minimum repeat length. An internal node at that depth is a repeated
window, and the overlapping leaves of such nodes are merged into maximal repeats.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from orderscope.llm.arrays import (
    merge_intervals,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from orderscope.llm.buckets import bucket_count, pack_buckets, packed_schema, per_bucket
from orderscope.llm.words import (
    SLICE_BYTES,
    Words,
    extend_hashes,
    join_words,
    split_batches,
)

# Target total word count across all suffixes in one group.
GROUP_WORDS = 2_000_000

# Caps the lookup table sent to every task; only the most frequent prefixes are extended.
MAX_HOT_PREFIXES = 1_000_000

SPANS_TYPE = "array<struct<start: int, length: int>>"

# Expected sample count for a prefix at the hot threshold, which is an eighth of a group.
_HOT_PREFIX_SAMPLE_HITS = 32
_MIN_HOT_PREFIX_FREQUENCY = 512

_LEAF_LAYOUT = {"doc_id": np.int64, "text_id": np.int64, "position": np.int32}
_SUFFIX_LAYOUT = {**_LEAF_LAYOUT, "settled": np.bool_, "words": bytes}
_PREFIX_COUNT_LAYOUT = {
    "prefix": np.int64,
    "doc_id": np.int64,
    "seen": np.int32,
    "whole": bool,
    "words": bytes,
}


@dataclass(frozen=True)
class _Suffixes:
    """The suffixes of at least `depth` words in a batch of passages."""

    words: Words
    depth: int
    first_word: np.ndarray
    doc_id: np.ndarray
    text_id: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, passages: pa.RecordBatch, depth: int) -> "_Suffixes":
        words = Words.of(passages["text"])
        counts = passages["suffixes"].to_numpy()
        row_keys = (
            np.repeat(passages[name].to_numpy(), counts)
            for name in ("doc_id", "text_id")
        )
        positions = concat_ranges(passages["start"].to_numpy(), counts)
        return cls(
            words,
            depth,
            concat_ranges(words.offsets[:-1], counts),
            *row_keys,
            positions,
        )

    def windows(self, mask: np.ndarray) -> pa.Array:
        """Return the first `depth` words of each suffix, or an empty string where `mask` is false."""
        lengths = mask * self.depth
        word_bytes = self.words.spellings().take(
            concat_ranges(self.first_word, lengths)
        )
        return join_words(word_bytes, counts_to_offsets(lengths))


@dataclass(frozen=True)
class _HotPrefixIndex:
    """Index of hot prefixes, which form the top of the tree above the partitioned subtrees.

    `crowded` holds their hashes. A prefix that is still hot at full depth is a window that cannot
    be split further. It is stored in `hot_windows`, and `witnesses` holds the smallest sampled
    `doc_id` known to contain it.
    """

    crowded: pd.Index
    hot_windows: pa.Array
    witnesses: pa.Array

    def place(self, suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix hash and whether it is a known duplicate."""
        hashes = suffixes.words.hashes()
        prefix = np.zeros(len(suffixes.doc_id), np.int64)
        active_rows = np.arange(len(prefix))
        for step in range(suffixes.depth):
            next_hashes = hashes[suffixes.first_word[active_rows] + step]
            prefix[active_rows] = extend_hashes(prefix[active_rows], next_hashes)
            active_rows = active_rows[
                self.crowded.get_indexer(prefix[active_rows]) >= 0
            ]
        is_known_duplicate = np.zeros(len(prefix), bool)
        if len(active_rows):
            is_known_duplicate[active_rows] = True
            hot_indices = pc.index_in(
                suffixes.windows(is_known_duplicate), self.hot_windows
            )
            is_later_doc = pc.greater(suffixes.doc_id, self.witnesses.take(hot_indices))
            is_known_duplicate = is_later_doc.fill_null(False).to_numpy(
                zero_copy_only=False
            )
        return prefix, is_known_duplicate


def find_duplicate_spans(passages_df: DataFrame, depth: int) -> DataFrame:
    """Return the maximal `spans` of duplicate windows for each `doc_id` and `text_id`.

    A window is a duplicate if it also occurs in a document with a smaller ID. Each passage is a
    `text` that begins at word `start` of its document and contains `suffixes` windows of `depth`
    words. Words are compared by their bytes; hashes are used only for partitioning.
    """
    total_suffixes = passages_df.agg(F.sum("suffixes")).first()[0] or 0
    num_groups = bucket_count(
        passages_df.sparkSession, total_suffixes * depth, GROUP_WORDS
    )
    num_text_buckets = bucket_count(
        passages_df.sparkSession, total_suffixes, GROUP_WORDS // 2
    )
    hot_prefix_index = _build_hot_prefix_index(
        passages_df, depth, total_suffixes, num_groups
    )
    slice_bytes = max(SLICE_BYTES * 8 // depth, 1)

    def partition_suffixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, slice_bytes):
            suffixes = _Suffixes.of(batch, depth)
            prefix, is_known_duplicate = hot_prefix_index.place(suffixes)
            group_ids = (
                mix64(np.where(is_known_duplicate, suffixes.text_id, prefix))
                % num_groups
            )
            leaves = suffixes.doc_id, suffixes.text_id, suffixes.position
            yield pack_buckets(
                _SUFFIX_LAYOUT,
                group_ids,
                *leaves,
                is_known_duplicate,
                suffixes.windows(~is_known_duplicate),
            )

    def find_duplicate_leaves(
        doc_id, text_id, position, settled, words
    ) -> pa.RecordBatch:
        word_ids = _encode_words(words).reshape(-1, depth)
        is_duplicate = settled.copy()
        unresolved_rows = np.flatnonzero(~settled)
        is_duplicate[
            unresolved_rows[find_duplicate_suffixes(word_ids, doc_id[unresolved_rows])]
        ] = True
        leaves = doc_id[is_duplicate], text_id[is_duplicate], position[is_duplicate]
        return pack_buckets(
            _LEAF_LAYOUT, text_id[is_duplicate] % num_text_buckets, *leaves
        )

    def merge_windows(doc_id, text_id, position) -> pa.RecordBatch:
        order = np.lexsort((position, text_id, doc_id))
        doc_id = doc_id[order]
        text_id = text_id[order]
        position = position[order]
        first_windows, starts, ends = merge_intervals(
            position, position + depth, doc_id, text_id
        )
        offsets = run_offsets(doc_id[first_windows], text_id[first_windows])
        spans = pa.StructArray.from_arrays([starts, ends - starts], ["start", "length"])
        first_rows = first_windows[offsets[:-1]]
        columns = [
            doc_id[first_rows],
            text_id[first_rows],
            pa.ListArray.from_arrays(offsets, spans),
        ]
        return pa.record_batch(columns, ["doc_id", "text_id", "spans"])

    suffixes_df = passages_df.mapInArrow(
        partition_suffixes, packed_schema(_SUFFIX_LAYOUT)
    )
    duplicates_df = per_bucket(
        suffixes_df,
        _SUFFIX_LAYOUT,
        num_groups,
        find_duplicate_leaves,
        packed_schema(_LEAF_LAYOUT),
    )
    return per_bucket(
        duplicates_df,
        _LEAF_LAYOUT,
        num_text_buckets,
        merge_windows,
        f"doc_id long, text_id long, spans {SPANS_TYPE}",
    )


def find_duplicate_suffixes(word_ids: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return the indices of suffixes that share a full-depth node with one from a smaller `doc_id`.

    Each row of `word_ids` encodes one suffix. Subtrees are built top-down, one level at a time, and
    a node is pruned once all its leaves belong to the same document.
    """
    leaves = np.arange(len(word_ids))
    node_ids = np.zeros(len(leaves), np.int64)
    is_later_doc = np.zeros(len(leaves), bool)
    for level in word_ids.T:
        node_ids, edges = pd.factorize(mix64((node_ids << 32) | level[leaves]))
        min_doc_id = np.full(len(edges), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, node_ids, doc_id)
        is_later_doc = doc_id > min_doc_id[node_ids]
        is_internal = np.bincount(node_ids[is_later_doc], minlength=len(edges)) > 0
        is_active = is_internal[node_ids]
        leaves = leaves[is_active]
        node_ids = node_ids[is_active]
        doc_id = doc_id[is_active]
        is_later_doc = is_later_doc[is_active]
    return leaves[is_later_doc]


def _encode_words(texts: pa.Array) -> np.ndarray:
    """Dictionary-encode words, so two words share an ID if and only if they are equal."""
    return Words.of(texts).spellings().dictionary_encode().indices.to_numpy()


def _build_hot_prefix_index(
    passages_df: DataFrame, depth: int, total: int, num_groups: int
) -> _HotPrefixIndex:
    """Find hot prefixes by sampling. They reduce skew between groups and do not affect results."""
    sample_interval = (
        max(total // num_groups // 8, _MIN_HOT_PREFIX_FREQUENCY)
        // _HOT_PREFIX_SAMPLE_HITS
    )
    num_buckets = bucket_count(
        passages_df.sparkSession, total * depth / sample_interval, GROUP_WORDS // 2
    )

    def sample_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            suffixes = _Suffixes.of(batch, depth)
            is_sampled = (
                mix64(suffixes.text_id + suffixes.position) % sample_interval == 0
            )
            hashes, rows = suffixes.words.hashes(), np.flatnonzero(is_sampled)
            level_hashes = (
                hashes[suffixes.first_word[rows] + step] for step in range(depth)
            )
            prefix = np.concatenate(list(accumulate(level_hashes, extend_hashes)))
            suffix_rows = np.tile(rows, depth)
            first_rows, counts = _aggregate_prefix_counts(
                prefix, suffixes.doc_id[suffix_rows], np.ones(len(prefix), np.int64)
            )
            prefix = prefix[first_rows]
            suffix_rows = suffix_rows[first_rows]
            is_full_depth = first_rows >= len(rows) * (depth - 1)
            windows = pc.if_else(
                is_full_depth, suffixes.windows(is_sampled).take(suffix_rows), b""
            )
            columns = (
                prefix,
                suffixes.doc_id[suffix_rows],
                counts,
                is_full_depth,
                windows,
            )
            yield pack_buckets(
                _PREFIX_COUNT_LAYOUT, mix64(prefix) % num_buckets, *columns
            )

    def select_hot_prefixes(prefix, doc_id, seen, whole, words) -> pa.RecordBatch:
        first_rows, seen = _aggregate_prefix_counts(prefix, doc_id, seen)
        first_rows = first_rows[seen >= _HOT_PREFIX_SAMPLE_HITS]
        seen = seen[seen >= _HOT_PREFIX_SAMPLE_HITS]
        starts = counts_to_offsets(whole * depth)[first_rows]
        lengths = whole[first_rows] * depth
        word_bytes = Words.of(words).spellings().take(concat_ranges(starts, lengths))
        window = join_words(word_bytes, counts_to_offsets(lengths)).cast(pa.binary())
        columns = {
            "prefix": prefix[first_rows],
            "seen": seen,
            "doc_id": doc_id[first_rows],
            "window": window,
        }
        return pa.record_batch(columns)

    sampled_df = passages_df.mapInArrow(
        sample_prefixes, packed_schema(_PREFIX_COUNT_LAYOUT)
    )
    schema = "prefix long, seen long, doc_id long, window binary"
    counts_df = per_bucket(
        sampled_df, _PREFIX_COUNT_LAYOUT, num_buckets, select_hot_prefixes, schema
    )
    hot_prefixes = counts_df.orderBy(desc("seen"), "prefix").take(MAX_HOT_PREFIXES)
    hot_windows = [row for row in hot_prefixes if row.window]
    return _HotPrefixIndex(
        pd.Index([row.prefix for row in hot_prefixes], dtype=np.int64),
        pa.array([bytes(row.window) for row in hot_windows], pa.large_binary()),
        pa.array([row.doc_id for row in hot_windows], pa.int64()),
    )


def _aggregate_prefix_counts(
    prefix: np.ndarray, doc_id: np.ndarray, seen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per distinct prefix, the index of the row with the smallest `doc_id` and the total count."""
    order = np.lexsort((doc_id, prefix))
    offsets = run_offsets(prefix[order])
    return order[offsets[:-1]], segment_sums(seen[order], offsets)
