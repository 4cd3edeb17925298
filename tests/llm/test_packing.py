"""Test that sequence packing round-trips the tokenizer's token IDs."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderscope.llm.packing import (
    compute_binary_chunk_lengths,
    pack_documents,
    write_length_buckets,
)
from orderscope.llm.recipe import resolve_tokenizer_file
from orderscope.llm.tokenizing import pack_token_ids, text_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import rows

EDGE_CASE_FRAGMENTS = ["'s", "It", ",!", *"'ÉßÿJ\u030cΣİ.7 \n\x1c"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = text_encoder(tokenizer_json)
    fragments = st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]
    ) | st.characters(codec="utf-8")

    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    @given(st.lists(fragments, max_size=12).map("".join))
    def assert_same_ids(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == pack_token_ids(expected)

    assert_same_ids()


def test_chunk_lengths_are_full_sequences_then_powers_of_two():
    lengths, offsets = compute_binary_chunk_lengths(np.array([1, 8, 21]), max_length=8)
    assert (lengths.tolist(), offsets.tolist()) == ([1, 8, 8, 8, 4, 1], [0, 1, 2, 6])


def test_chunks_reconstruct_documents_and_are_indexed_by_length_bucket(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(size * size, size) for size in range(40)),
        prose(30_000, "long"),
    ]
    docs = with_conflicting_columns(
        create_text_df(spark, enumerate(texts))
    ).repartition(3)
    packed = pack_documents(docs, resolve_tokenizer_file(), end_id=1)
    chunks = sorted(packed.collect())

    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        assert b"".join(
            c.ids for c in sorted(doc_chunks, key=lambda c: c.start)
        ) == pack_token_ids(ids)
        assert all(
            c.ids == pack_token_ids(ids[c.start : c.start + c.length])
            for c in doc_chunks
        )
        assert {chunk.doc_tokens for chunk in doc_chunks} == {len(ids)}

    lengths = [chunk.length for chunk in chunks]
    assert set(lengths) == {2**power for power in range(12)}
    assert lengths == sorted(lengths, reverse=True)
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert all(
        c.bucket_index == c.sequence_id - lengths.index(c.length) for c in chunks
    )

    write_length_buckets(packed, str(tmp_path / "sequences"))
    assert len(list(tmp_path.glob("sequences/length=*"))) == 12


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    docs = create_text_df(spark, [(1, "cat"), (1, "cat"), (None, None)])
    chunks = pack_documents(docs, resolve_tokenizer_file(), end_id=1)
    assert rows(chunks, "sequence_id", "doc_id", "length") == [
        (0, 1, 2),
        (1, 1, 2),
        (2, None, 1),
    ]


def test_seeded_shuffle_separates_duplicates_and_is_independent_of_partitioning(spark):
    docs = create_text_df(spark, [(i // 2, "a cat sat") for i in range(2000)])
    baseline, repartitioned, reseeded = (
        rows(
            pack_documents(df, resolve_tokenizer_file(), end_id=1, seed=seed),
            "sequence_id",
            "doc_id",
        )
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    sequence_ids, doc_ids = zip(*baseline)
    assert baseline == repartitioned != reseeded and sequence_ids == tuple(range(2000))
    assert sorted(doc_ids) == [i // 2 for i in range(2000)]
    assert np.count_nonzero(np.diff(doc_ids) == 0) < 6


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(spark):
    assert (
        pack_documents(
            create_text_df(spark, []), resolve_tokenizer_file(), end_id=1
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_text_df(spark, []),
            resolve_tokenizer_file(),
            end_id=1,
            max_length=1000,
        )
