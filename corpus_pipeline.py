"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `labels.parquet`. Each stage writes Parquet that the next
stage reads back, so losing an executor only requires rerunning that executor's tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from orderscope import build_session
from orderscope.llm import recipe
from orderscope.llm.columns import stash_columns, restore_columns
from orderscope.llm.jaccard import drop_near_duplicates
from orderscope.llm.mixing import mix_sources
from orderscope.llm.packing import pack_documents, write_length_buckets
from orderscope.llm.quality import fit_quality_model, filter_by_quality_score
from orderscope.llm.stored import store
from orderscope.llm.substrings import remove_duplicate_substrings


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier.

    Each row is scored only on its full, untruncated text, so duplicate rows get the same result.
    Null text is scored as empty text. Other columns pass through; empty input yields empty output.
    """
    return filter_by_quality_score(
        docs, fit_quality_model(docs, recipe.read_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest `doc_id` in each group.

    Documents are compared on their full text. Null or empty text is never treated as a duplicate.
    Other columns pass through; empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that already appear in earlier documents, and update `n_chars`.

    Documents with every word removed are dropped; those with no words or null text are unchanged.
    Text is searched without truncation. Other columns pass through; empty input yields empty output.
    """
    deduplicated = remove_duplicate_substrings(
        stash_columns(
            docs, doc_id=col("doc_id"), text=col("text"), n_chars=col("n_chars")
        )
    )
    is_unchanged = col("n_removed") == 0
    retained_docs = deduplicated.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return restore_columns(retained_docs, docs, text=col("text"), n_chars=n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size.

    Null text has size 0, a null source is treated as a separate source, and duplicate rows all count.
    Size ties are broken by a hash. Rows are never modified; empty input yields empty output.
    """
    return mix_sources(docs, **recipe.MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split it into sequences with power-of-two lengths.

    Sequences are numbered randomly so that duplicates from upsampling rarely share a batch.
    Null or empty text yields only the end token; long text is split without truncation. Duplicate
    rows are each packed. Only `doc_id` and `text` are read; empty input yields no sequences.
    """
    return pack_documents(
        docs, recipe.resolve_tokenizer_file(), recipe.END_ID, seed=recipe.ORDER_SEED
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training sequences."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="new folder for the sequences, one subfolder per length"
    )
    arguments = parser.parse_args()
    write_length_buckets(run(build_session(), arguments.data_dir), arguments.output_dir)
