"""Substring deduplication: remove passages that also occur in an earlier document.

A window is `window_words` consecutive words of one document. A word is removed if any window
covering it also occurs in a document with a smaller `doc_id`. Windows are matched against the
original input, so the first occurrence of a passage is kept, as are repeats within one document.

Duplicates are found by `suffix_trees`. Two kinds of suffix are filtered out first because their
outcome is already known: those of exact duplicates, and those that must end in a shallow leaf.

- A null text stays null and has no words. A text shorter than a window is never changed.
- Rows with the same ID are not deduplicated against each other; each is evaluated on its own text.
- A row with a null `doc_id` is left unchanged and never causes removals from other rows.
- Long texts are never truncated. Empty input gives an empty result.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from orderscope.llm.arrays import (
    merge_intervals,
    counts_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from orderscope.llm.columns import stash_columns, restore_columns
from orderscope.llm.shared_tokens import (
    TokenSets,
    deduplicate_token_lists,
    find_shared_tokens,
)
from orderscope.llm.stored import broadcast_if_small, store
from orderscope.llm.suffix_trees import SPANS_TYPE, find_duplicate_spans
from orderscope.llm.words import Words, ngram_hashes, slice_by_bytes, split_batches
from orderscope.llm.workers import nondeterministic_arrow_udf, limit_arrow_batch_size
from orderscope.operators.joins import join_dimension

WINDOW_WORDS = 13

_ROW_KEY = ["doc_id", "text_id"]
_UNBOUNDED_LENGTH = 2**31 - 1
_TYPICAL_WORD_BYTES = 6


def remove_duplicate_substrings(
    docs_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages from `text`, keeping all rows and the remaining text's whitespace.

    Adds `n_words` (the input word count), `n_removed`, and `removed_spans` with the `start` and
    `length` of each span, in words. Other columns pass through unless they have one of those names.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    limit_arrow_batch_size(docs_df.sparkSession)
    keyed_df = stash_columns(
        docs_df,
        doc_id=col("doc_id").cast("long"),
        text_id=xxhash64("text"),
        text=col("text"),
    )
    spans_df = _find_spans_to_remove(
        keyed_df.select(*_ROW_KEY, "text").dropna(), window_words
    )

    @nondeterministic_arrow_udf(
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = [
            _remove_spans(texts[rows], spans[rows], window_words)
            for rows in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(chunks)

    result_df = join_dimension(keyed_df, spans_df, _ROW_KEY, "left").withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    fields = result_df.schema["cut"].dataType.names
    return restore_columns(
        result_df, docs_df, **{name: col("cut")[name] for name in fields}
    )


def _find_spans_to_remove(texts_df: DataFrame, window_words: int) -> DataFrame:
    """Return the `spans` to remove for each row that contains duplicate text."""
    digests_df = store(
        texts_df.select(
            *_ROW_KEY,
            unhex(sha2("text", 256)).alias("digest"),
            octet_length("text").alias("bytes"),
        )
    )
    first_docs_df = digests_df.groupBy("digest", "text_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    originals_df = store(first_docs_df.select(*_ROW_KEY))
    full_text_span = array(
        struct(lit(0).alias("start"), lit(_UNBOUNDED_LENGTH).alias("length"))
    )
    exact_duplicates_df = join_dimension(
        digests_df.select(*_ROW_KEY), originals_df, _ROW_KEY, "left_anti"
    ).distinct()

    total_bytes = digests_df.agg(F.sum("bytes")).first()[0] or 0
    passages_df = store(
        _find_candidate_passages(texts_df, originals_df, window_words, total_bytes)
    )
    spans_df = find_duplicate_spans(passages_df, window_words)
    return broadcast_if_small(
        spans_df.unionByName(exact_duplicates_df.withColumn("spans", full_text_span)),
        "spans",
    )


def _find_candidate_passages(
    texts_df: DataFrame, originals_df: DataFrame, window_words: int, total_bytes: int
) -> DataFrame:
    """Return the passages of `originals_df` whose suffixes may reach a deep internal node.

    Equal windows have the same minimizer, so a window whose minimizer occurs in no other text is a
    leaf. Adjacent windows usually share a minimizer, which makes minimizers cheap to count.
    """

    def build_minimizer_sets(batch: pa.RecordBatch) -> TokenSets:
        _, minimizers, offsets = _compute_minimizers(
            Words.of(batch["text"]), window_words
        )
        is_first = is_run_start(minimizers, offsets_to_parent_indices(offsets))
        sets = deduplicate_token_lists(
            minimizers[is_first], counts_to_offsets(segment_sums(is_first, offsets))
        )
        return TokenSets(batch["text_id"].to_numpy(), *sets)

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for raw_batch in split_batches(batches):
            batch = raw_batch.filter(
                is_run_start(*(raw_batch[name].to_numpy() for name in _ROW_KEY))
            )
            words = Words.of(batch["text"])
            window_starts, minimizers, offsets = _compute_minimizers(
                words, window_words
            )
            is_candidate = pc.is_in(minimizers, batch["tokens"].flatten()).to_numpy(
                zero_copy_only=False
            )
            window_starts = window_starts[is_candidate]
            window_text_indices = offsets_to_parent_indices(offsets)[is_candidate]
            first_windows, starts, ends = merge_intervals(
                window_starts, window_starts + 1, window_text_indices
            )
            text_indices = window_text_indices[first_windows]
            byte_ranges = zip(words.starts[starts], words.ends[ends + window_words - 2])
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_indices) for name in _ROW_KEY},
                    "start": starts - words.offsets[text_indices],
                    "suffixes": ends - starts,
                    "text": pa.array(
                        [words.data[start:end].tobytes() for start, end in byte_ranges],
                        pa.binary(),
                    ),
                }
            )

    density = 2 / (window_words - _choose_minimizer_length(window_words) + 2)
    estimated_tokens = total_bytes / _TYPICAL_WORD_BYTES * density
    shared_df = find_shared_tokens(
        texts_df.select("text_id", "text"), build_minimizer_sets, estimated_tokens
    )
    candidates_df = originals_df.join(
        shared_df.select(col("set_id").alias("text_id"), "tokens"), "text_id"
    )
    schema = "doc_id long, text_id long, start long, suffixes long, text binary"
    return join_dimension(texts_df, candidates_df, _ROW_KEY).mapInArrow(
        extract_passages, schema
    )


def _choose_minimizer_length(window_words: int) -> int:
    """Return an n-gram length at which chance matches are rare but windows still share minimizers."""
    return math.ceil(0.6 * window_words)


def _compute_minimizers(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's first word index and minimizer, and the offsets of each text's windows.

    The minimizer is the smallest hash among the shorter n-grams inside the window.
    """
    ngram_length = _choose_minimizer_length(window_words)
    minimizers = ngram_hashes(words.hashes(), ngram_length)
    for _ in range(window_words - ngram_length):
        minimizers = np.minimum(minimizers[:-1], minimizers[1:])
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    return window_starts, minimizers[window_starts], counts_to_offsets(window_counts)


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, window_words: int
) -> pa.StructArray:
    words = Words.of(texts)
    word_counts = words.counts
    text_indices = offsets_to_parent_indices(
        counts_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    # Exact duplicates get a full-text span even when shorter than a window; ignore those spans.
    is_valid = word_counts[text_indices] >= window_words
    start, length = (
        spans.flatten().field(name).to_numpy()[is_valid] for name in ("start", "length")
    )
    text_indices = text_indices[is_valid]
    length = np.minimum(length, word_counts[text_indices] - start).astype(np.int32)
    offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))

    # Remove each span's trailing whitespace, and its leading whitespace if it ends the text.
    first_word = words.offsets[text_indices] + start
    at_end = start + length == word_counts[text_indices]
    text_start = words.text_starts[text_indices]
    text_end = words.text_starts[text_indices + 1] - 1
    prev_word_end = np.where(start > 0, words.ends[first_word - 1], text_start)
    byte_starts = np.where(at_end, prev_word_end, words.starts[first_word]) - text_start
    byte_ends = (
        np.where(at_end, text_end, words.starts.take(first_word + length, mode="clip"))
        - text_start
    )

    cleaned = texts.cast(pa.large_binary()).to_pylist()
    for row in np.unique(text_indices):
        span_slice = slice(offsets[row], offsets[row + 1])
        retained_ranges = zip(
            [0, *byte_ends[span_slice]], [*byte_starts[span_slice], None]
        )
        cleaned[row] = b"".join(
            cleaned[row][begin:end] for begin, end in retained_ranges
        )
    removed_spans = pa.StructArray.from_arrays([start, length], ["start", "length"])
    fields = {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_words": word_counts,
        "n_removed": segment_sums(length, offsets),
        "removed_spans": pa.ListArray.from_arrays(offsets, removed_spans),
    }
    return pa.record_batch(fields).to_struct_array()
