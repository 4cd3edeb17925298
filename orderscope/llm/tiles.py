"""Tiled top-k vector search, comparing one query block with one candidate block at a time.

Queries and candidates are partitioned into fixed-size blocks and materialised once. Each query
block is then broadcast for one scan over the candidate blocks. A task streams its partition and
reuses each query's heap across blocks, so later blocks are pruned against a high threshold. Blocks
are never shuffled: only each task's top-k results per query are, and these are merged with heaps.

- Rows with a null `vec_id` are dropped. Rows are deduplicated by id, keeping the smallest vector.
- Shorter vectors are zero-padded.
- Self-matches are excluded. If there are no queries or no candidates, the result is empty.
- Only the columns that a search requests are read.
"""

import heapq
import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    forall,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderscope.llm.stored import store
from orderscope.llm.workers import limit_arrow_batch_size
from orderscope.sources.scratch import new_scratch_path

BLOCK_COMPONENTS = 2**20
# Query blocks are also sized so that their heaps hold at most this many entries in total.
HEAP_ENTRIES = 2**19

# Candidate blocks are shrunk to use all cores, but not below this row count.
_MIN_BLOCK_ROWS = 1024
# Ids that differ only in these low bits share a block, since adjacent vectors are often similar.
_ID_RUN_BITS = 5
_LISTS_PER_BATCH = 1000


class TopKHeap:
    """A min-heap of the `k` highest scores seen so far, with ties broken by smallest id."""

    def __init__(self, k: int):
        # The root is the next entry to evict: the lowest score, then the largest id.
        self._k, self._entries = k, []

    @property
    def threshold(self) -> float:
        """The minimum score that can still enter the heap."""
        return self._entries[0][0] if len(self._entries) == self._k else -math.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids) > self._k:
            top_mask = scores >= np.partition(scores, -self._k)[-self._k]
            ids, scores = ids[top_mask], scores[top_mask]
        top_indices = np.lexsort((ids, -scores))[: self._k]
        for entry in zip(
            scores[top_indices].tolist(),
            (-vec_id for vec_id in ids[top_indices].tolist()),
        ):
            if len(self._entries) < self._k:
                heapq.heappush(self._entries, entry)
            else:
                heapq.heappushpop(self._entries, entry)

    def ranked(self) -> tuple[list[int], list]:
        """Return the ids and scores in descending score order."""
        sorted_entries = sorted(self._entries, reverse=True)
        return [-negated_id for _, negated_id in sorted_entries], [
            score for score, _ in sorted_entries
        ]


Batches = Iterator[pa.RecordBatch]
Block = dict[str, np.ndarray]
# Builds a block from ascending ids, their vectors and one Arrow array per extra column.
Indexer = Callable[..., Block]
# One heap per result list, keyed by a tuple of integers. Heaps are created on first access.
Heaps = Mapping[tuple[int, ...], TopKHeap]
# Scores a query block against a candidate block and updates the queries' heaps.
Searcher = Callable[[Block, Block, Heaps], None]


@dataclass(frozen=True)
class Vectors:
    """A materialised vector table with `rows` distinct ids and a maximum dimension of `width`."""

    table: DataFrame
    rows: int
    width: int

    @classmethod
    def of(cls, df: DataFrame, *extra_cols: str) -> "Vectors":
        non_null_df = df.select(
            col("vec_id").cast("long"), "embedding", *extra_cols
        ).dropna()
        min_record = F.min(struct("embedding", *extra_cols)).alias("first")
        deduplicated_df = store(
            non_null_df.groupBy("vec_id").agg(min_record).select("vec_id", "first.*")
        )
        row_count, width = deduplicated_df.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        return cls(deduplicated_df, row_count, width or 1)


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def plain_block(ids: np.ndarray, vectors: np.ndarray) -> Block:
    return {"ids": ids, "vectors": vectors}


def build_candidate_blocks(candidates: Vectors, index: Indexer) -> DataFrame:
    """Build and materialise the candidate blocks, coalesced to one partition per core."""
    parallelism = candidates.table.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.ceil(candidates.rows * candidates.width / BLOCK_COMPONENTS)
    num_blocks = max(
        min_blocks, min(parallelism, candidates.rows // _MIN_BLOCK_ROWS), 1
    )
    return store(
        _build_blocks(candidates.table, num_blocks, candidates.width, index)
    ).coalesce(parallelism)


def iter_query_blocks(
    queries: Vectors, width: int, results_per_query: int, index: Indexer
) -> Iterator[bytes]:
    """Yield serialised query blocks, sized for `results_per_query` and the candidates' `width`."""
    num_blocks = math.ceil(
        queries.rows * max(width / BLOCK_COMPONENTS, results_per_query / HEAP_ENTRIES)
    )
    blocks_df = store(_build_blocks(queries.table, max(num_blocks, 1), width, index))
    # Each block was written by a separate task, so there is one file per block.
    for file in map(unquote, blocks_df.inputFiles()):
        for row in (
            blocks_df.sparkSession.read.schema(blocks_df.schema).parquet(file).collect()
        ):
            yield row.arrays


def search_tiles(
    queries: Iterable[bytes],
    candidates: DataFrame,
    k: int,
    search: Searcher,
    score_type: str,
    key_cols: Sequence[str] = ("query_id",),
) -> DataFrame:
    """Return the top `k` results per key: the `key_cols`, 1-based `rank`, `vec_id` and `score`."""
    spark = candidates.sparkSession
    scratch_path = new_scratch_path(candidates.sparkSession)
    limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(
        f"name array<long>, ids array<long>, scores array<{score_type}>"
    )
    udf_kwargs = {"k": k, "schema": to_arrow_schema(schema)}
    result_paths = []
    for block_id, query_block in enumerate(queries):
        query_broadcast = spark.sparkContext.broadcast(query_block)
        local_top_k_df = candidates.mapInArrow(
            partial(_search_blocks, query_broadcast, search, **udf_kwargs), schema
        )
        sorted_df = local_top_k_df.repartition("name").sortWithinPartitions("name")
        result_paths.append(f"{scratch_path}/{block_id}")
        store(
            sorted_df.mapInArrow(partial(_merge_top_k, **udf_kwargs), schema),
            result_paths[-1],
        )
        query_broadcast.destroy()
    top_k_df = spark.read.schema(schema).parquet(*result_paths)
    return top_k_df.select("name", posexplode(arrays_zip("ids", "scores"))).select(
        *(col("name")[i].alias(name) for i, name in enumerate(key_cols)),
        (col("pos") + 1).alias("rank"),
        col("col.ids").alias("vec_id"),
        col("col.scores").alias("score"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    indexers: tuple[Indexer, Indexer],
    search: Searcher,
    score_type: str,
) -> DataFrame:
    """Return the top `k` candidates per query. `indexers` build the query and candidate blocks."""
    if k < 1:
        raise ValueError("Ask for at least one result")
    candidate_vectors = Vectors.of(candidates)
    query_blocks = iter_query_blocks(
        Vectors.of(queries), candidate_vectors.width, k, indexers[0]
    )
    return search_tiles(
        query_blocks,
        build_candidate_blocks(candidate_vectors, indexers[1]),
        k,
        search,
        score_type,
    )


def _build_blocks(
    vectors: DataFrame, count: int, width: int, index: Indexer
) -> DataFrame:
    """Build one row of serialised `arrays` per block.

    Vectors are truncated to `width`, since the other side is zero in all later dimensions.
    """
    extra_cols = vectors.columns[2:]

    def build_block(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by("vec_id")
        embeddings = sorted_table["embedding"].combine_chunks()
        components = embeddings.flatten().to_numpy()
        matrix = np.zeros((len(sorted_table), width), components.dtype)
        matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
            components
        )
        buffer = io.BytesIO()
        extra_arrays = (sorted_table[name].combine_chunks() for name in extra_cols)
        np.savez(
            buffer, **index(sorted_table["vec_id"].to_numpy(), matrix, *extra_arrays)
        )
        return pa.table({"arrays": [buffer.getvalue()]})

    block_id = pmod(F.hash(shiftright("vec_id", _ID_RUN_BITS)), lit(count))
    truncated_df = vectors.withColumns(
        {"block": block_id, "embedding": F.slice("embedding", 1, width)}
    )
    partitioned_df = truncated_df.repartitionById(count, "block")
    return partitioned_df.groupBy("block").applyInArrow(build_block, "arrays binary")


def _deserialize_block(payload: bytes) -> Block:
    with np.load(io.BytesIO(payload)) as arrays:
        return dict(arrays)


def _search_blocks(
    asking: Broadcast, search: Searcher, batches: Batches, k: int, schema: pa.Schema
) -> Batches:
    query_block = _deserialize_block(asking.value)
    heaps = defaultdict(partial(TopKHeap, k))
    for batch in batches:
        for payload in batch["arrays"]:
            search(query_block, _deserialize_block(payload.as_py()), heaps)
    yield from _heaps_to_batches(heaps.items(), schema)


def _merge_top_k(batches: Batches, k: int, schema: pa.Schema) -> Batches:
    """Merge consecutive partial results with the same key, keeping at most `k` entries per key."""

    def merge_results(partial_results: Iterable[tuple]) -> TopKHeap:
        heap = TopKHeap(k)
        for _, ids, scores in partial_results:
            heap.offer(np.array(ids), np.array(scores))
        return heap

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows_by_key = groupby(rows, key=lambda row: row[0])
    return _heaps_to_batches(
        ((key, merge_results(group)) for key, group in rows_by_key), schema
    )


def _heaps_to_batches(heaps: Iterable[tuple], schema: pa.Schema) -> Batches:
    results = ((key, *heap.ranked()) for key, heap in heaps)
    while rows := list(islice(results, _LISTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
