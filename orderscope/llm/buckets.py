"""A batched shuffle for large numbers of small records between NumPy tasks.

A Spark row is several times the size of such a record, so each batch packs its records into one row
per bucket, with one binary column per field.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from orderscope.llm.arrays import run_offsets
from orderscope.llm.words import join_words

# Maps field names to NumPy dtypes. `bytes` marks a text field, whose values are joined by spaces.
RecordLayout = Mapping[str, type]

# Spark's default shuffle codec compresses repeated IDs and text poorly. Zstandard is worth the cost
# when payloads average at least this many records.
_MIN_RECORDS_TO_COMPRESS = 32


def bucket_count(spark: SparkSession, num_records: float, bucket_size: int) -> int:
    """Return the number of buckets needed to hold about `bucket_size` records each.

    There is always at least one bucket per shuffle partition.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_records / bucket_size),
    )


def packed_schema(layout: RecordLayout) -> str:
    return ", ".join(
        ["bucket int, compressed boolean", *(f"{name} binary" for name in layout)]
    )


def pack_buckets(
    layout: RecordLayout, bucket_ids: np.ndarray, *fields: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack records into one row per non-empty bucket. `fields` must be in `layout` order."""
    # NumPy sorts narrow integers in linear time.
    sort_indices = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket_ids[sort_indices])
    nonempty_buckets = bucket_ids[sort_indices[offsets[:-1]]].astype(np.int32)
    should_compress = len(bucket_ids) >= _MIN_RECORDS_TO_COMPRESS * len(
        nonempty_buckets
    )
    columns = {
        "bucket": nonempty_buckets,
        "compressed": np.full(len(nonempty_buckets), should_compress),
    }
    compress = zstandard.ZstdCompressor(level=1).compress
    for (name, dtype), values in zip(layout.items(), fields, strict=True):
        if dtype is bytes:
            payloads = join_words(values.take(sort_indices), offsets)
        else:
            data = values.astype(dtype, copy=False)[sort_indices]
            buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
            payloads = pa.Array.from_buffers(
                pa.large_binary(), len(nonempty_buckets), buffers
            )
        if should_compress:
            payloads = pa.array(map(compress, payloads.to_pylist()), pa.binary())
        columns[name] = payloads.cast(pa.binary())
    return pa.record_batch(columns)


def per_bucket(
    packed_df: DataFrame,
    layout: RecordLayout,
    num_buckets: int,
    reduce_fn: Callable,
    schema: str,
) -> DataFrame:
    """Call `reduce_fn` on each bucket's unpacked fields. It must return a batch of `schema`."""

    def reduce_bucket(table: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        fields = []
        for name, dtype in layout.items():
            payloads_with_flags = zip(
                table[name].to_pylist(), table["compressed"].to_pylist()
            )
            payloads = [
                decompress(payload) if compressed else payload
                for payload, compressed in payloads_with_flags
            ]
            if dtype is bytes:
                fields.append(pa.array(payloads, pa.large_binary()))
            else:
                fields.append(np.frombuffer(b"".join(payloads), dtype))
        return pa.Table.from_batches([reduce_fn(*fields)])

    return (
        packed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )
