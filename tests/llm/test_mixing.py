"""Test systematic sampling guarantees and mix targets, using manual and iterative references."""

import math
import random
import struct
from collections import Counter

import pytest

from orderscope.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    spark_hash,
    split_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_allocation(sizes, weights, total, max_repeats):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (total - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = {
            name
            for name in uncapped
            if scale * weights[name] > max_repeats * sizes[name]
        }
        if not capped:
            return targets | {name: scale * weights[name] for name in uncapped}
        targets |= {name: max_repeats * sizes[name] for name in capped}
        uncapped -= capped
    return targets


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sources = rng.choices(["B", "a", "b", "é", "z", None], [1, 30, 4, 2, 8, 3], k=1500)
    records = [
        (i, "w " * int(rng.paretovariate(1) * 3), s) for i, s in enumerate(sources)
    ]
    edge_cases = [(None, text, "b") for text in EDGE_CASE_TEXTS]
    return [
        *records,
        *records[:20],
        *edge_cases,
        (-1, "w " * 20_000, "a"),
        (-2, None, "c"),
    ]


def test_sampled_source_sizes_approximate_targets(spark, corpus):
    docs = with_conflicting_columns(create_df(spark, SOURCE_DOCUMENT_SCHEMA, corpus))
    plan = plan_mix(docs, (5, 2, 1), total_share=1.5, max_repeats=2).collect()
    assert len(plan) == len(corpus)
    assert all(row.size == len(split_words(row.text)) for row in plan)
    assert_conflicting_columns_preserved(plan, except_for=["size"])

    weights = {"B": 5, "a": 2, "b": 1, "c": 5, "z": 2, "é": 1, None: 5}
    sizes = {
        name: sum(row.size for row in plan if row.source == name) for name in weights
    }
    for name, target in reference_allocation(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        source_rows = [row for row in plan if row.source == name]
        rate = target / max(sizes[name], 1)
        assert all(
            r.source_size == sizes[name] and math.isclose(r.target, target)
            for r in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, corpus):
    docs = create_df(spark, SOURCE_DOCUMENT_SCHEMA, corpus)
    options = {"weights": (1, 2), "total_share": 0.8, "max_repeats": 3}
    planned_counts = Counter()
    for *row, copies in rows(plan_mix(docs, **options), *docs.columns, "copies"):
        planned_counts[tuple(row)] += copies
    mixed = mix_sources(docs.repartition(5), **options)
    assert Counter(rows(mixed)) == planned_counts
    assert Counter(rows(mix_sources(docs, seed=1, **options))) != planned_counts
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "share, expected",
    [(1.0, [20, 80, 20, 0]), (0.5, [20, 32, 8, 0]), (9.0, [20, 100, 100, 0])],
)
def test_targets_respect_named_weights_and_max_repeats(spark, share, expected):
    sizes = [(1, "a", 10), (2, "b", 50), (3, None, 50), (4, "unlisted", 10)]
    docs = create_df(spark, "doc_id long, source string, tokens int", sizes)
    plan = plan_mix(
        docs, {"a": 5, "b": 4, None: 1}, share, max_repeats=2, size="tokens"
    )
    assert [target for _, target in rows(plan, "doc_id", "target")] == pytest.approx(
        expected
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = create_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    assert mix_sources(docs, (1,)).collect() == []
    with pytest.raises(ValueError):
        plan_mix(docs, (1, -1))


def test_copy_counts_match_systematic_sampling_reference(spark, corpus):
    def sort_key(row):
        return -row.size, spark_hash(struct.pack("<q", row.doc_id), seed)

    seed = struct.pack("<i", 0)
    plan = plan_mix(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, corpus[:1500]), (5, 2, 1), 1.5, 2
    ).collect()
    for source in "Babéz":
        running_sum = spark_hash(source.encode(), seed) % 10**9 / 1e9
        for row in sorted((row for row in plan if row.source == source), key=sort_key):
            previous_sum = running_sum
            running_sum = running_sum + row.target / row.source_size
            assert row.copies == math.floor(running_sum) - math.floor(previous_sum)


def test_intermediate_writes_exclude_text(spark, corpus, writes):
    assert (
        mix_sources(
            create_df(spark, SOURCE_DOCUMENT_SCHEMA, corpus[:1500]), (1,), 9.0
        ).count()
        == 1500
    )
    written_columns = {
        name for write in writes for name in spark.read.parquet(write.path).columns
    }
    assert "size" in written_columns and not written_columns & {"text", "_1"}


def test_duplicate_rows_are_sampled_as_separate_documents(spark):
    docs = create_df(
        spark, SOURCE_DOCUMENT_SCHEMA, [(1, "two words", "a")] * 600
    ).repartition(4)
    plan = plan_mix(docs, (1,), total_share=1.25, max_repeats=2)
    assert Counter(row.copies for row in plan.collect()) == {1: 450, 2: 150}
