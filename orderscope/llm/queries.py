"""Queries that run each operator on a full Parquet table using the settings in `recipe`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
)

from orderscope.llm import recipe
from orderscope.llm.collocations import mine_collocations, top_collocations
from orderscope.llm.columns import WORD_PATTERN, word_count
from orderscope.llm.integers import quantise_vector
from orderscope.llm.jaccard import jaccard_components
from orderscope.llm.language import fit_language_model, identify_languages
from orderscope.llm.mixing import plan_mix
from orderscope.llm.neighbours import nearest_neighbours
from orderscope.llm.packing import pack_documents
from orderscope.llm.quality import fit_quality_model, score_quality
from orderscope.llm.recipe import held_out, read_table
from orderscope.llm.sharding import assign_shards, rendezvous_shard
from orderscope.llm.stored import store
from orderscope.llm.substrings import remove_duplicate_substrings
from orderscope.llm.token_shards import write_token_shards
from orderscope.llm.top_k import top_inner_products
from orderscope.llm.url_filter import fit_url_model, classify_urls
from orderscope.sources.scratch import new_scratch_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence assignment and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, recipe.resolve_tokenizer_file(tokenizer_dir), recipe.END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        # Each chunk is its own sequence, so the offset is always 0.
        lit(0).cast("long").alias("offset"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using rules and a tree-based model.

    The model is fitted on `labelled_urls` (columns `url` and `blocked`), which defaults to the
    `url_labels` table in `data_dir`.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    if labelled_urls is None:
        labelled_urls = read_table(spark, data_dir, "url_labels")
    return classify_urls(pages, recipe.URL_RULES, fit_url_model(labelled_urls)).drop(
        "url"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(store(sizes), size="size", **recipe.MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, recipe.read_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added.

    The size and checksum cover the full text. Null texts are treated as empty.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(store(records), recipe.NUM_SHARDS)
    return assignments.withColumn(
        "grown_shard", rendezvous_shard("doc_id", recipe.NUM_SHARDS + 1)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    retained_text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise to steps of 1/256 and return the top 5 inner products per id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantise_vector("embedding", 256))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token shards and read back each document's offset, token count and checksum.

    `output_dir` defaults to a new path in the shared scratch directory.
    """
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark),
        recipe.resolve_tokenizer_file(tokenizer_dir),
        recipe.SHARD_END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score."""
    return top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")), 2000
    )
