"""Sharding by weighted rendezvous hashing, using only Spark SQL expressions.

Each (key, shard) pair is hashed to an exponentially distributed score, divided by the shard's
weight, and the record goes to the shard with the lowest score. Adding a shard or raising its weight
moves records only into that shard. Setting a weight to 0 moves only that shard's records.

- Keys are compared as strings, so widening their type does not change assignments.
- Rows with the same key share a shard and get consecutive slots; so do all rows with a null key.
- Other columns pass through unless an output column has the same name. Empty input stays empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    struct,
    transform,
    when,
    xxhash64,
)

from orderscope.llm.columns import stash_columns, restore_columns, uniform
from orderscope.llm.numbering import add_global_row_number

# Either the number of equally weighted shards or one weight per shard.
ShardSpec = int | Sequence[float]


def rendezvous_shard(key_col: str, shards: ShardSpec) -> Column:
    """Return the zero-based shard index of each row. Ties go to the lower index."""
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or min(weights) < 0:
        raise ValueError("Shard weights cannot be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        score = -log(uniform(col(key_col).cast("string"), shard)) / weight
        return when(weight > 0, struct(score.alias("wait"), shard.alias("shard")))

    return array_min(transform(lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame, shards: ShardSpec, key_col: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, the row's consecutive zero-based position within its shard.

    Slots follow a deterministic pseudorandom order. Row numbering is distributed, so a shard can
    be far larger than a single task could handle.
    """
    key_str = col(key_col).cast("string")
    sharded_df = stash_columns(
        df,
        shard=rendezvous_shard(key_col, shards),
        draw=xxhash64(key_str),
        name=key_str,
    )
    numbered_df = add_global_row_number(sharded_df, "shard", ["draw", "name"])
    return restore_columns(numbered_df, df, shard=col("shard"), slot=col("number"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_df.write.partitionBy("shard").parquet(path)
