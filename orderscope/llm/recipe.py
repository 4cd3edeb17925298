"""Production settings and input readers shared by the queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from orderscope.llm.url_filter import ALLOW, BLOCK, Rule

TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for packed sequences and token shards, respectively.
END_ID = 1
SHARD_END_ID = 2

MIX = {"weights": (5, 2, 1), "total_share": 1.5, "max_repeats": 2}
ORDER_SEED = 0
NUM_SHARDS = 16

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the `TOKENIZER_DIR` env var."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))


def held_out() -> Column:
    """Flag the holdout split: a third of documents by `doc_id` hash. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())
