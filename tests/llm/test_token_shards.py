"""Tests for the wavelet matrix against NumPy arrays, and for token shard round trips."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderscope.llm import token_shards
from orderscope.llm.recipe import resolve_tokenizer_file
from orderscope.llm.token_shards import Shard, TokenShards, write_token_shards
from orderscope.llm.tokenizing import pack_token_ids
from orderscope.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import rows

EOS_TOKEN_ID = 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(size * 7, size) for size in range(60)),
    prose(40_000, "long"),
    "ka lo",
]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 70_001])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 2**32])
def test_access_rank_and_select_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    values = rng.choice(rng.integers(0, alphabet, 50), length)
    original = WaveletMatrix.of(values)
    matrix = WaveletMatrix.from_bytes(
        length, original.bits.tobytes(), original.ones.tobytes()
    )
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    ends = np.arange(length + 1)
    for value in {*values[:3].tolist(), 0, alphabet - 1, 2 * alphabet, -1}:
        positions = np.flatnonzero(values == value)
        assert (
            matrix.rank(np.array([value]), ends).tolist()
            == positions.searchsorted(ends).tolist()
        )
        assert (
            matrix.select(value, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_wavelet_matrix_has_low_storage_overhead():
    matrix = WaveletMatrix.of(np.arange(1_000_000) % 49_408)
    assert matrix.bits.nbytes + matrix.ones.nbytes < 1.07 * 2 * matrix.length


@pytest.fixture(scope="module")
def documents() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in TEXTS
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    docs_df = with_conflicting_columns(
        create_text_df(spark, enumerate(TEXTS))
    ).repartition(5)
    write_token_shards(
        docs_df.selectExpr("*", "1 AS origin"),
        path,
        resolve_tokenizer_file(),
        EOS_TOKEN_ID,
        2000,
    )
    return path


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_documents_round_trip_in_order(
    spark, folder, documents, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(token_shards, "BROADCAST_ROWS", broadcast_rows)
    offsets = np.cumsum([0, *map(len, documents)]).tolist()
    expected = [
        (i, offsets[i], len(ids), pack_token_ids(ids))
        for i, ids in enumerate(documents)
    ]
    assert rows(TokenShards(spark, folder).documents()) == expected


def test_each_file_is_one_shard_readable_without_spark(folder, documents):
    tables = [pq.read_table(file) for file in Path(folder).glob("shards/*.parquet")]
    assert len(tables) > 12 and {len(table) for table in tables} == {1}
    for shard in map(Shard.of, tables):
        ids = [
            token for doc_id in shard.doc_ids.to_pylist() for token in documents[doc_id]
        ]
        assert shard.matrix.access(np.arange(len(ids))).tolist() == ids
        assert shard.bounds[-2] < 2000


def test_reads_arbitrary_token_ranges(spark, folder, documents):
    stream = list(enumerate(token for ids in documents for token in ids))
    for start, stop in [
        (0, 1),
        (1500, 90_000),
        (len(stream) - 2, 10**9),
        (10**9, 10**10),
        (5, 5),
    ]:
        assert (
            rows(TokenShards(spark, folder).tokens(start, stop)) == stream[start:stop]
        )


def test_token_counts_match_stream(spark, folder, documents):
    expected_counts = Counter(token for ids in documents for token in ids)
    query_ids = range(-1, 70_000)
    counts_df = TokenShards(spark, folder).counts([*query_ids, EOS_TOKEN_ID])
    assert rows(counts_df) == [(token, expected_counts[token]) for token in query_ids]


def test_phrase_matches_do_not_cross_document_boundaries(spark, folder, documents):
    shards = TokenShards(spark, folder)
    offsets = np.cumsum([0, *map(len, documents)]).tolist()
    matching_phrases = (
        [EOS_TOKEN_ID],
        documents[-1][:2],
        documents[-1],
        documents[20][5:11],
    )
    for phrase in (*matching_phrases, [EOS_TOKEN_ID, EOS_TOKEN_ID], [10**6]):
        assert rows(shards.occurrences(phrase)) == [
            (doc_id, pos, offsets[doc_id] + pos)
            for doc_id, ids in enumerate(documents)
            for pos in range(len(ids))
            if ids[pos : pos + len(phrase)] == phrase
        ]
    with pytest.raises(ValueError, match="at least one id"):
        shards.occurrences([])


def test_duplicate_and_null_ids_are_preserved_distributed_and_ordered_deterministically(
    spark, tmp_path
):
    duplicates = [(5, "cat")] * 3000
    docs_df = create_text_df(
        spark, [(None, "x"), *duplicates, (5, "a dog"), (5, None), (-1, "")]
    )
    outputs = (
        write_token_shards(
            docs_df.repartition(num_partitions),
            f"{tmp_path}/{num_partitions}",
            resolve_tokenizer_file(),
            EOS_TOKEN_ID,
        )
        for num_partitions in (1, 16)
    )
    single_partition_rows, multi_partition_rows = (
        rows(shards.documents(), "start", "doc_id", "ids") for shards in outputs
    )
    assert single_partition_rows == multi_partition_rows and [
        doc_id for _, doc_id, _ in single_partition_rows
    ] == [-1, *[5] * 3002, None]
    tables = map(pq.read_table, tmp_path.glob("16/shards/*.parquet"))
    assert max(len(Shard.of(table).doc_ids) for table in tables) < 2000


def test_consecutive_long_texts_are_balanced_across_tasks(spark, tmp_path, monkeypatch):
    short_texts = ["a short page"] * 2000
    long_texts = [prose(4000, seed) for seed in range(80)]
    texts = [*short_texts, *long_texts, *short_texts]
    monkeypatch.setattr(token_shards, "TASK_BYTES", sum(map(len, texts)) // 8)
    docs_df = create_text_df(spark, enumerate(texts))
    shards = write_token_shards(
        docs_df, str(tmp_path), resolve_tokenizer_file(), EOS_TOKEN_ID
    )
    token_counts = pq.read_table(tmp_path / "parts")["tokens"].to_pylist()
    assert max(token_counts) < 0.35 * sum(token_counts)
    doc_order = [doc_id for _, doc_id in rows(shards.documents(), "start", "doc_id")]
    assert doc_order == list(range(len(texts)))


def test_empty_input_produces_empty_stream(spark, tmp_path):
    shards = write_token_shards(
        create_text_df(spark, []),
        f"{tmp_path}/none",
        resolve_tokenizer_file(),
        EOS_TOKEN_ID,
    )
    assert rows(shards.documents()) == rows(shards.tokens(0, 9)) == []
    assert rows(shards.counts([EOS_TOKEN_ID])) == [(EOS_TOKEN_ID, 0)]
