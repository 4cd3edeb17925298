"""Find the tokens in each text's token set that also occur in another set.

Tokens are 64-bit hashes of phrases. Nearly all occur only once in a corpus, and filtering those out
is what keeps duplicate document and substring detection affordable.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from orderscope.llm.arrays import (
    counts_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    run_offsets,
    segment_sums,
)
from orderscope.llm.buckets import bucket_count, pack_buckets, packed_schema, per_bucket
from orderscope.llm.words import split_batches

BUCKET_TOKENS = 2_000_000

# Caps the lookup table sent to every task. Any token left out has under a millionth of all postings.
MAX_HOT_TOKENS = 1_000_000

# Expected sample count for a token at the hot threshold, which is an eighth of a bucket.
_HOT_TOKEN_SAMPLE_HITS = 32
_MIN_HOT_TOKEN_FREQUENCY = 512

_POSTING_LAYOUT = {"token": np.int64, "set_id": np.int64, "size": np.int32}
_COUNTED_POSTING_LAYOUT = {**_POSTING_LAYOUT, "holders": np.int32}
_TOKEN_SET_SCHEMA = "set_id long, size int, tokens array<long>, holders array<int>"


@dataclass(frozen=True)
class TokenSets:
    """A batch of token sets: set `i` has ID `ids[i]` and contains `tokens[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


TokenSetBuilder = Callable[[pa.RecordBatch], TokenSets]


def deduplicate_token_lists(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each token list, returning the remaining tokens and their offsets."""
    sorted_tokens = tokens.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_tokens[start:end].sort()
    is_first = is_run_start(sorted_tokens, offsets_to_parent_indices(offsets))
    return sorted_tokens[is_first], counts_to_offsets(segment_sums(is_first, offsets))


def find_shared_tokens(
    texts_df: DataFrame, build_sets: TokenSetBuilder, total_tokens: float
) -> DataFrame:
    """Return `set_id`, `size`, `tokens` and `holders` for each set that shares a token.

    `build_sets` returns one token set per row for a batch of `texts_df`. Rows with the same ID and
    size are treated as one set. `tokens` contains only the shared tokens, rarest first in a
    globally consistent order, and `holders` is the number of sets containing each. For a hot token
    that frequency is an estimate, because its postings are salted across all buckets rather than
    counted in one. `total_tokens` is used only to size the buckets.
    """
    num_buckets = bucket_count(texts_df.sparkSession, total_tokens, BUCKET_TOKENS)
    hot_tokens = _estimate_hot_tokens(
        texts_df,
        build_sets,
        max(total_tokens / num_buckets / 8, _MIN_HOT_TOKEN_FREQUENCY),
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_sets = build_sets(batch)
            sizes = np.diff(token_sets.offsets)
            is_first = (
                ~pd.DataFrame({"id": token_sets.ids, "size": sizes})
                .duplicated()
                .to_numpy()
            )
            token = token_sets.tokens[np.repeat(is_first, sizes)]
            set_id, size = (
                np.repeat(column[is_first], sizes[is_first])
                for column in (token_sets.ids, sizes)
            )
            salt = np.where(hot_tokens.index.get_indexer(token) >= 0, set_id, 0)
            yield pack_buckets(
                _POSTING_LAYOUT, (token + salt) % num_buckets, token, set_id, size
            )

    def count_postings(
        token: np.ndarray, set_id: np.ndarray, size: np.ndarray
    ) -> pa.RecordBatch:
        hot_indices = hot_tokens.index.get_indexer(token)
        rows = np.flatnonzero(
            pd.Series(token).duplicated(keep=False).to_numpy() | (hot_indices >= 0)
        )
        rows = rows[np.lexsort((size[rows], set_id[rows], token[rows]))]
        rows = rows[is_run_start(token[rows], set_id[rows], size[rows])]
        run_lengths = np.diff(run_offsets(token[rows]))
        frequencies = np.repeat(run_lengths, run_lengths)
        is_hot = hot_indices[rows] >= 0
        frequencies[is_hot] = hot_tokens.to_numpy()[hot_indices[rows[is_hot]]]
        rows = rows[frequencies > 1]
        frequencies = frequencies[frequencies > 1]
        matched_ids = set_id[rows]
        return pack_buckets(
            _COUNTED_POSTING_LAYOUT,
            matched_ids % num_buckets,
            token[rows],
            matched_ids,
            size[rows],
            frequencies,
        )

    postings_df = texts_df.mapInArrow(emit_postings, packed_schema(_POSTING_LAYOUT))
    counted_df = per_bucket(
        postings_df,
        _POSTING_LAYOUT,
        num_buckets,
        count_postings,
        packed_schema(_COUNTED_POSTING_LAYOUT),
    )
    return per_bucket(
        counted_df,
        _COUNTED_POSTING_LAYOUT,
        num_buckets,
        _group_postings_by_set,
        _TOKEN_SET_SCHEMA,
    )


def _estimate_hot_tokens(
    texts_df: DataFrame, build_sets: TokenSetBuilder, hot_threshold: float
) -> pd.Series:
    """Estimate from a sample how many sets contain each hot token, indexed by token.

    Missing a hot token affects performance but not correctness.
    """

    def emit_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch({"token": build_sets(batch).tokens})

    sample_rate = _HOT_TOKEN_SAMPLE_HITS / hot_threshold
    counts_df = (
        texts_df.sample(sample_rate, seed=0)
        .mapInArrow(emit_tokens, "token long")
        .groupBy("token")
        .count()
    )
    hot_tokens_df = counts_df.where(col("count") >= _HOT_TOKEN_SAMPLE_HITS).orderBy(
        desc("count"), "token"
    )
    token_counts = np.array(hot_tokens_df.take(MAX_HOT_TOKENS), np.int64).reshape(-1, 2)
    frequencies = np.minimum(token_counts[:, 1] / sample_rate, np.iinfo(np.int32).max)
    return pd.Series(frequencies.astype(np.int32), index=token_counts[:, 0])


def _group_postings_by_set(
    token: np.ndarray, set_id: np.ndarray, size: np.ndarray, holders: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((token, holders, size, set_id))
    offsets = run_offsets(set_id[order], size[order])
    first_rows = order[offsets[:-1]]
    return pa.record_batch(
        {
            "set_id": set_id[first_rows],
            "size": size[first_rows],
            "tokens": pa.ListArray.from_arrays(offsets, token[order]),
            "holders": pa.ListArray.from_arrays(offsets, holders[order]),
        }
    )
