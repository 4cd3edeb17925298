"""Store a corpus as a single stream of token ids, in shards that are searchable without decoding.

Each shard is a wavelet matrix of whole documents, stored in a self-contained file that supports
access (the id at a position), rank (the count of an id) and select (the positions of an id). It is
a single-row, Zstandard-compressed Parquet file, so Spark commits it like any other table and
PyArrow can read it anywhere:

    shards/*.parquet   part, offset     writer partition id, and token offset within that partition
                       doc_ids, ends    document ids, and their end offsets within the shard
                       bits, ones       bit planes and their rank directory, see `WaveletMatrix`
    parts/*.parquet    part, first_token, tokens; written last, so it acts as a completion marker

- A null or empty text becomes a document containing only the end id. Texts are never truncated.
- Every row is a document, including duplicates. Null `doc_id`s sort last, and rows with the same id
  are ordered by a hash of their text, so the stream is independent of the input partitioning.
- An empty table produces a directory with no documents. Only `doc_id` and `text` are read.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    element_at,
    lit,
    octet_length,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from orderscope.llm.arrays import counts_to_offsets
from orderscope.llm.stored import BROADCAST_ROWS
from orderscope.llm.tokenizing import ID_BYTES, pack_token_ids, text_encoder
from orderscope.llm.wavelet import WaveletMatrix
from orderscope.llm.words import split_batches, to_utf8_bytes
from orderscope.llm.workers import limit_arrow_batch_size
from orderscope.operators.joins import join_dimension
from orderscope.operators.ranks import running_totals

SHARD_TOKENS = 2**22
TASK_BYTES = 64 * 2**20

_MIN_PLACEHOLDER_BYTES = 256
_POSITIONS_PER_CHUNK = 2**16
_SHARD_SCHEMA = "part int, offset long, doc_ids array<long>, ends array<long>, bits binary, ones binary"
_PARTS_SCHEMA = "part int, first_token long, tokens long"


@dataclass(frozen=True)
class Shard:
    """A shard at stream offset `first`. Document `d` spans `bounds[d]` to `bounds[d + 1]`."""

    first: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, file: pa.Table | pa.RecordBatch, stream_offset: int = 0) -> "Shard":
        """Load a shard from the single row of a shard file."""
        bounds = np.append(0, file["ends"][0].values.to_numpy())
        buffers = (file[name][0].as_buffer() for name in ("bits", "ones"))
        matrix = WaveletMatrix.from_bytes(int(bounds[-1]), *buffers)
        return cls(stream_offset, file["doc_ids"][0].values, bounds, matrix)

    def find(self, phrase: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document indices and start positions where `phrase` occurs.

        Only occurrences of the phrase's rarest token id are checked.
        """
        counts = self.matrix.rank(phrase, self.matrix.length)
        rarest_offset, *other_offsets = np.argsort(counts, kind="stable")
        for ordinals in _iter_position_chunks(0, counts[rarest_offset]):
            positions = self.matrix.select(int(phrase[rarest_offset]), ordinals)
            doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
            starts = positions - rarest_offset
            is_match = (starts >= self.bounds[doc_indices]) & (
                starts + len(phrase) <= self.bounds[doc_indices + 1]
            )
            for offset in other_offsets:
                is_match[is_match] = (
                    self.matrix.access(starts[is_match] + offset) == phrase[offset]
                )
            yield doc_indices[is_match], starts[is_match]


class TokenShards:
    """Reader for the output of `write_token_shards`. Queries run on each shard in Spark tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self._parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` in the stream, `n_tokens` and 32-bit `ids`."""

        def decode_documents(shard: Shard) -> Iterator[Mapping]:
            arrays = (shard.bounds * ID_BYTES, shard.matrix.values().astype("<u4"))
            buffers = [None, *map(pa.py_buffer, arrays)]
            ids = pa.Array.from_buffers(pa.large_binary(), len(shard.doc_ids), buffers)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.first + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": ids.cast(pa.binary()),
            }

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token_id` at each `position` in `[start, stop)`, e.g. a training batch."""
        part_start = col("first_token")
        part_end = col("first_token") + col("tokens")
        overlapping_parts = self._parts.filter((part_start < stop) & (part_end > start))
        min_part, max_part = overlapping_parts.agg(F.min("part"), F.max("part")).first()

        def read_range(shard: Shard) -> Iterator[Mapping]:
            local_range = np.clip(
                [start - shard.first, stop - shard.first], 0, shard.matrix.length
            )
            for positions in _iter_position_chunks(*local_range):
                yield {
                    "position": shard.first + positions,
                    "token_id": shard.matrix.access(positions),
                }

        part_filter = col("part").between(min_part, max_part)
        return self._ask(read_range, "position long, token_id long", part_filter)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id`, at a cost independent of its frequency."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard) -> Iterator[Mapping]:
            yield {
                "token_id": unique_ids,
                "found": shard.matrix.rank(unique_ids, shard.matrix.length),
            }

        token_ids_df = self._shards.sparkSession.createDataFrame(
            pa.table({"token_id": unique_ids})
        )
        counts_df = self._ask(count_tokens, "token_id long, found long").union(
            token_ids_df.select("*", lit(0))
        )
        return counts_df.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, phrase: Sequence[int]) -> DataFrame:
        """Return the `doc_id`, document `offset` and stream `position` of each phrase match."""
        if not len(phrase):
            raise ValueError("A phrase needs at least one id")
        ids = np.array(phrase, np.int64)

        def find_matches(shard: Shard) -> Iterator[Mapping]:
            for doc_indices, starts in shard.find(ids):
                yield {
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": starts - shard.bounds[doc_indices],
                    "position": shard.first + starts,
                }

        return self._ask(find_matches, "doc_id long, offset long, position long")

    def _ask(
        self,
        query_fn: Callable[[Shard], Iterable[Mapping]],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        def query_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, stream_offset in enumerate(batch["first"].to_pylist()):
                    yield from map(
                        pa.record_batch, query_fn(Shard.of(batch[row:], stream_offset))
                    )

        limit_arrow_batch_size(self._shards.sparkSession)
        parts_df = (
            broadcast(self._parts)
            if self._parts.count() <= BROADCAST_ROWS
            else self._parts
        )
        shards_df = join_dimension(
            self._shards if predicate is None else self._shards.filter(predicate),
            parts_df,
            "part",
        )
        stream_offset = col("first_token") + col("offset")
        return shards_df.withColumn("first", stream_offset).mapInArrow(
            query_shards, schema
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Write each text's token ids and `end_id` to a new directory, in ascending `doc_id` order.

    A shard is flushed after the document that brings it to `shard_tokens`. Texts are shuffled once;
    token ids are never shuffled. `tokenizer_file` is read on the driver, not on the executors.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_bytes = pack_token_ids([end_id])

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_json)
        doc_ids = []
        encoded_docs = []
        offset = 0
        token_count = 0
        doc_batches = (batch.filter(batch["is_document"]) for batch in batches)
        for batch in split_batches(filter(len, doc_batches)):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), to_utf8_bytes(batch["text"])
            ):
                doc_ids.append(doc_id)
                encoded_docs.append(encode(text) + end_bytes)
                token_count += len(encoded_docs[-1]) // ID_BYTES
                if token_count >= shard_tokens:
                    yield _build_shard_row(offset, doc_ids, encoded_docs)
                    doc_ids = []
                    encoded_docs = []
                    offset = offset + token_count
                    token_count = 0
        if encoded_docs:
            yield _build_shard_row(offset, doc_ids, encoded_docs)

    shards_df = _range_partition_by_bytes(docs).mapInArrow(build_shards, _SHARD_SCHEMA)
    shards_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )
    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes_df = written_df.groupBy("part").agg(
        F.sum(element_at("ends", -1)).alias("tokens")
    )
    parts_df = running_totals(part_sizes_df, ["part"], ["tokens"])
    first_token = col("tokens_before").alias("first_token")
    parts_df.select("part", first_token, "tokens").hint("rebalance").write.parquet(
        f"{path}/parts"
    )
    return TokenShards(spark, path)


def _range_partition_by_bytes(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the rows so that each task gets about `TASK_BYTES` of text.

    Spark balances ranges by row count, so a run of very long documents would skew one partition. To
    weight rows by size, each text gets one empty placeholder row per multiple of the mean text size,
    with `is_document` set to false. Placeholders at most double the row count.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    text_bytes = zeroifnull(octet_length("text"))
    total_bytes, mean_bytes = (
        texts_df.agg(F.sum(text_bytes), avg(text_bytes)).fillna(0).first()
    )
    num_partitions = max(
        math.ceil(total_bytes / TASK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_placeholders = (text_bytes / max(mean_bytes, _MIN_PLACEHOLDER_BYTES)).cast(
        "int"
    )
    text_hashes = array_repeat(xxhash64("text"), 1 + num_placeholders)
    is_document = col("place") == 0
    keyed_df = texts_df.select(
        "*", posexplode(text_hashes).alias("place", "content")
    ).select(
        "doc_id",
        "content",
        when(is_document, col("text")).alias("text"),
        is_document.alias("is_document"),
        # Salt with the source partition id to spread rows with identical id and text.
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), "content"]
    partitioned_df = keyed_df.repartitionByRange(num_partitions, *sort_keys, "origin")
    return partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", "is_document"
    )


def _build_shard_row(
    offset: int, doc_ids: list[int | None], encoded_docs: list[bytes]
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.frombuffer(b"".join(encoded_docs), "<u4"))
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "ends": [
                counts_to_offsets(np.fromiter(map(len, encoded_docs), np.int64))[1:]
                // ID_BYTES
            ],
            "bits": [matrix.bits.tobytes()],
            "ones": [matrix.ones.tobytes()],
        }
    )


def _iter_position_chunks(start: int, stop: int) -> Iterator[np.ndarray]:
    for chunk_start in range(start, stop, _POSITIONS_PER_CHUNK):
        yield np.arange(chunk_start, min(chunk_start + _POSITIONS_PER_CHUNK, stop))
