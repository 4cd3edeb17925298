"""Test corpus queries on the sample tables against reference SQL or held-out labels."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from orderscope.llm import definitions, queries
from orderscope.llm.recipe import resolve_tokenizer_file
from tests.support import assert_same_rows, rows


def table(sample_dir, name):
    return pd.read_parquet(f"{sample_dir}/{name}.parquet")


def token_ids(sample_dir, end_id):
    """Return each document's token IDs as little-endian 32-bit integers, ordered by `doc_id`."""
    docs = table(sample_dir, "documents").sort_values("doc_id")
    encodings = Tokenizer.from_file(resolve_tokenizer_file()).encode_batch(
        docs.text.tolist(), add_special_tokens=False
    )
    return {
        i: np.array([*enc.ids, end_id], "<u4") for i, enc in zip(docs.doc_id, encodings)
    }


def is_held_out(doc_ids):
    return [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in doc_ids]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.embedding_neighbours, definitions.EMBEDDING_NEIGHBOURS_SQL),
        (queries.embedding_top_scores, definitions.EMBEDDING_TOP_SCORES_SQL),
        (queries.language_collocations, definitions.LANGUAGE_COLLOCATIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_exact_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs = table(sample_dir, "documents")
    result = queries.document_languages(spark, sample_dir).toPandas().merge(docs)
    assert len(result) == len(docs) and result.held_out.tolist() == is_held_out(
        result.doc_id
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    result = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "labels"))
    )
    positive_rates = result[result.held_out].groupby("quality").predicted.mean()
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.2


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs = table(small_dir, "documents")
    labels = table(small_dir, "labels")
    docs.loc[is_held_out(docs.doc_id), "lang"] = "wrong"
    labels.loc[is_held_out(labels.doc_id), "quality"] = 0
    docs.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    for query in (queries.document_languages, queries.quality_scores):
        assert_same_rows(
            query(spark, str(tmp_path)).collect(), query(spark, small_dir).collect()
        )


def test_url_classifier_trains_on_labels_in_input_directory(
    spark, sample_dir, tmp_path
):
    pages = table(sample_dir, "pages")
    pages["blocked"] = pages.url.str.contains("&")
    pages.to_parquet(tmp_path / "pages.parquet")
    pages[::2].to_parquet(tmp_path / "url_labels.parquet")
    result = queries.url_verdicts(spark, str(tmp_path)).toPandas().merge(pages)
    assert len(result) == len(pages)
    unmatched = result[result.rule.isna()]
    assert (
        unmatched.blocked.any()
        and ((unmatched.verdict == "block") == unmatched.blocked).all()
    )


def test_source_mix_upsamples_corpus_by_50_percent(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    assert mix.groupby("source").target.max().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.03)
    assert (mix.taken <= 2 * mix["size"]).all()


def test_shard_metadata_matches_documents(spark, sample_dir):
    docs = table(sample_dir, "documents")
    result = queries.document_shards(spark, sample_dir).toPandas().merge(docs)
    assert result["size"].tolist() == [len(text.encode()) + 1 for text in result.text]
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in result.text
    ]
    assert set(result.shard) == set(range(16)) and len(result) == len(docs)
    assert set(result.grown_shard[result.grown_shard != result.shard]) == {16}


def test_packed_sequences_contain_every_token_once(spark, small_dir):
    chunks = queries.packed_sequences(spark, small_dir).toPandas()
    documents = chunks.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert len(documents) == len(table(small_dir, "documents"))
    assert documents.length.equals(documents.doc_tokens)
    assert chunks.sequence_id.is_unique and not chunks.offset.any()
    ids = token_ids(small_dir, end_id=1)
    expected = (
        ids[chunk.doc_id][chunk.start :][: chunk.length]
        for chunk in chunks.itertuples()
    )
    assert chunks.ids_crc32.tolist() == list(map(zlib.crc32, expected))


def test_stored_tokens_match_tokenizer_output_in_document_order(spark, small_dir):
    ids = token_ids(small_dir, end_id=2)
    offsets = np.cumsum([0, *map(len, ids.values())]).tolist()
    expected = [
        (i, offset, len(tokens), zlib.crc32(tokens))
        for (i, tokens), offset in zip(ids.items(), offsets)
    ]
    assert rows(queries.stored_tokens(spark, small_dir)) == expected
