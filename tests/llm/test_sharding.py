"""Tests for rendezvous hashing: weighted balance and minimal reassignment when shards change."""

import math
import struct
import zlib
from collections import Counter

import pytest

from orderscope.llm.queries import document_shards
from orderscope.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    spark_hash,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import rows

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *layouts):
    shard_cols = (rendezvous_shard("id", layout) for layout in layouts)
    return spark.range(NUM_KEYS).select(*shard_cols).collect()


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    reassigned = [
        after
        for before, after in collect_shard_assignments(spark, 16, 17)
        if before != after
    ]
    assert set(reassigned) == {16}
    assert len(reassigned) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_shards_balance_by_weight_and_draining_reassigns_only_drained_keys(spark):
    assignments = collect_shard_assignments(spark, [1, 2, 5, 2], [1, 0, 5, 2])
    counts = Counter(before for before, _ in assignments)
    fractions = [counts[shard] / NUM_KEYS for shard in range(4)]
    assert fractions == pytest.approx([0.1, 0.2, 0.5, 0.2], abs=0.01)
    assert all((before != after) == (before == 1) for before, after in assignments)


def test_slots_are_contiguous_and_depend_only_on_keys(spark, tmp_path):
    docs_df = create_text_df(
        spark, [*((n, None) for n in range(500)), *[(7, "x"), (None, "")] * 200]
    )
    assigned_df = assign_shards(
        with_conflicting_columns(docs_df).selectExpr("*", "-1 AS Shard"), 4
    )
    actual = assigned_df.collect()
    assert (
        len(actual) == 900 and len({(row.doc_id, row.shard) for row in actual}) == 501
    )
    for shard, count in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(count)
        )
    assert_conflicting_columns_preserved(actual)

    int_keys_df = docs_df.selectExpr("int(doc_id) AS doc_id").repartition(7)
    assert rows(assign_shards(int_keys_df, 4)) == rows(
        assigned_df, "doc_id", "shard", "slot"
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_text_df(spark, []), 3).collect() == []


@pytest.mark.parametrize("shards", [0, [0, 0], [2, -1]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)


def test_selects_shard_with_lowest_weighted_score(spark):
    def weighted_score(key: int, shard: int) -> float:
        hash_value = spark_hash(str(key).encode(), struct.pack("<i", shard)) % 2**64
        return -math.log(hash_value / 2**64) / weights[shard]

    weights = [1, 3, 0.5, 2]
    expected = [
        (min(range(4), key=lambda shard: weighted_score(key, shard)),)
        for key in range(NUM_KEYS)
    ]
    assert collect_shard_assignments(spark, weights) == expected


def test_sizes_and_checksums_of_null_empty_and_very_long_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000]
    create_text_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded_texts = [(text or "").encode() for text in texts]
    actual = rows(document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32")
    assert actual == [
        (i, len(data) + 1, zlib.crc32(data)) for i, data in enumerate(encoded_texts)
    ]
