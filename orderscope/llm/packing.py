"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many maximum-length chunks as fit, and the remainder is split by the
binary decomposition of its length. Each chunk is one training sequence, and batches are sampled
from buckets of equal-length sequences. No padding is needed, and no sequence spans documents.

- A null or empty text is encoded as just the end token. Long texts are never truncated.
- Every row is packed, including duplicates and rows with a null `doc_id`. Empty input produces
  empty output.
- Only `doc_id` and `text` are read.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when, xxhash64

from orderscope.llm.arrays import counts_to_offsets, offsets_to_parent_indices
from orderscope.llm.numbering import add_global_row_number, add_row_number_by_partition
from orderscope.llm.stored import store
from orderscope.llm.tokenizing import ID_BYTES, pack_token_ids, text_encoder
from orderscope.llm.words import split_batches, to_utf8_bytes
from orderscope.llm.workers import limit_arrow_batch_size

MAX_LENGTH = 2048

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = MAX_LENGTH,
    seed: int | None = None,
) -> DataFrame:
    """Return one row per training sequence. `tokenizer_file` is read only on the driver.

    `ids` holds `length` little-endian 32-bit token ids from offset `start` of document `doc_id`,
    which has `doc_tokens` tokens including `end_id`. `bucket_index` is the zero-based index within
    a length bucket, and `sequence_id` is the global index, longest first. With a `seed`, these give
    a random training order that is independent of partitioning. Without one they follow the input,
    and numbering only shuffles token data above roughly 150,000 input partitions.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token = pack_token_ids([end_id])

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_json)
        for batch in split_batches(batches):
            encoded = [
                encode(text) + end_token for text in to_utf8_bytes(batch["text"])
            ]
            yield _split_into_chunks(batch["doc_id"], encoded, max_length)

    chunks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_chunk, _CHUNK_SCHEMA
    )
    if seed is None:
        numbered = chunk_index = add_row_number_by_partition(
            chunks, "length", ["doc_id", "start"]
        )
    else:
        stored_chunks = store(chunks.withColumns(_chunk_id_columns()))
        chunk_index = _add_random_row_number(
            stored_chunks.select("piece", "length", "content"), seed
        )
        numbered = stored_chunks.join(chunk_index.select("piece", "number"), "piece")
    bucket_offset, cumulative_count = lit(0), 0
    for length, count in sorted(
        chunk_index.groupBy("length").count().collect(), reverse=True
    ):
        bucket_offset = when(col("length") == length, cumulative_count).otherwise(
            bucket_offset
        )
        cumulative_count += count
    return numbered.select(
        (bucket_offset + col("number")).alias("sequence_id"),
        col("number").alias("bucket_index"),
        *chunks.columns,
    )


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Write the output of `pack_documents` to a new Parquet directory, partitioned by `length`."""
    sequences.write.partitionBy("length").parquet(path)


def compute_binary_chunk_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened chunk lengths (longest first per document) and per-document offsets."""
    exponents = np.arange(max_length.bit_length())[::-1]
    chunk_counts = (token_counts[:, None] >> exponents) & 1
    chunk_counts[:, 0] = token_counts // max_length
    lengths = np.repeat(
        np.tile(1 << exponents, len(token_counts)), chunk_counts.ravel()
    )
    return lengths, counts_to_offsets(chunk_counts.sum(axis=1))


def _chunk_id_columns() -> dict[str, Column]:
    return {
        "piece": monotonically_increasing_id(),
        "content": xxhash64("doc_id", "start", "doc_tokens", "ids"),
    }


def _add_random_row_number(chunks: DataFrame, seed: int) -> DataFrame:
    """Number chunks randomly per length, ranking them first so duplicates get distinct sort keys."""
    ranked = add_global_row_number(chunks, "length", ["content"])
    with_sort_key = ranked.select(
        "piece", "length", xxhash64("number", lit(seed)).alias("draw")
    )
    return add_global_row_number(with_sort_key, "length", ["draw"])


def _split_into_chunks(
    doc_ids: pa.Array, encoded: list[bytes], max_length: int
) -> pa.RecordBatch:
    token_counts = np.fromiter(map(len, encoded), np.int64) // ID_BYTES
    lengths, doc_offsets = compute_binary_chunk_lengths(token_counts, max_length)
    doc_indices = offsets_to_parent_indices(doc_offsets)
    token_offsets = counts_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer(token_offsets * ID_BYTES),
        pa.py_buffer(b"".join(encoded)),
    ]
    ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": token_offsets[:-1] - counts_to_offsets(token_counts)[doc_indices],
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": ids.cast(pa.binary()),
        }
    )
