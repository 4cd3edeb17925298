"""Test collocation mining and stripe counting against a brute-force Python reference."""

import random
import re
from collections import Counter

import pytest

from orderscope.llm import collocations, stripes
from orderscope.llm.collocations import mine_collocations, top_collocations
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import create_df, rows, settings

TEXT_SCHEMA = "lang string, text string"


def count_ngrams(docs, max_length):
    counts = Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(segment.split())
            counts[lang, ()] += len(words)
            for n in range(1, max_length + 1):
                counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    return counts


def reference_collocations(docs, min_count, max_length):
    counts = count_ngrams(docs, max_length)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for j in range(len(words) + 1)
        for i in range(j)
        if j - i < len(words) and 100 * count >= 80 * counts[lang, words[i:j]]
    }
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], range(1, len(words))
        split_counts = {
            k: (counts[lang, words[:k]], counts[lang, words[k:]]) for k in splits
        }
        score, split = min(
            (2_000_000 * count // sum(split_counts[k]), k) for k in splits
        )
        yield lang, b" ".join(words).decode(), count, *split_counts[split], counts[
            lang, ()
        ], score, split


@pytest.fixture(scope="module")
def corpus():
    """Generate synthetic documents with fixed phrases, single words and every separator type."""
    rng = random.Random(0)
    phrases = [
        "New York",
        "new york city",
        "a b c d e",
        "ha ha ha",
        "É é",
        "x\x00 y z",
        "the",
    ]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r", " - "]

    def generate_text(size):
        parts = (
            rng.choice([*phrases, "the", prose(1, rng.random())]) for _ in range(size)
        )
        return "".join(part + rng.choice(separators) for part in parts)

    langs = ["en", "en", "en", "de", "und", None, ""]
    docs = [(rng.choice(langs), generate_text(rng.randrange(40))) for _ in range(200)]
    return [
        *docs,
        *docs[:20],
        ("en", generate_text(20_000)),
        *(("odd", text) for text in EDGE_CASE_TEXTS),
    ]


@pytest.mark.parametrize("min_count, longest", [(5, 4), (1, 3)])
def test_collocations_match_reference(spark, corpus, min_count, longest):
    docs_df = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, corpus)
    ).selectExpr("*", "1 AS seed")
    expected = sorted(reference_collocations(corpus, min_count, longest))
    assert {phrase.count(" ") for _, phrase, *_ in expected} == set(range(1, longest))
    assert rows(mine_collocations(docs_df, min_count, longest)) == expected


def test_results_unaffected_by_split_stripes_hash_collisions_and_small_batches(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(stripes, "PART_OCCURRENCES", 1000)
    monkeypatch.setattr(stripes, "SIEVE_SLOTS", 64)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        actual = rows(mine_collocations(create_df(spark, TEXT_SCHEMA, corpus), 5))
    assert actual == sorted(reference_collocations(corpus, 5, 4))


def test_skewed_prefix_is_aggregated_in_balanced_parts(spark, monkeypatch):
    monkeypatch.setattr(stripes, "PART_OCCURRENCES", 1000)
    docs = [("en", f"the w{i % 2000} once{i}") for i in range(8000)]
    stripe_rows = stripes.count_stripes(
        create_df(spark, TEXT_SCHEMA, docs), 2, min_count=4
    ).collect()
    parts = [stripe for stripe in stripe_rows if stripe.prefix == "the"]
    assert len(parts) == 8 and max(part.total for part in parts) < 1200
    assert sum(part.total for part in parts) == 8000
    assert sum(map(Counter, (part.next for part in parts)), Counter()) == {
        f"w{i}": 4 for i in range(2000)
    }


def test_top_collocations_per_language_break_ties_by_count_and_byte_order(spark):
    counts = {"\U0001f600 a": 2, "￮ b": 2, "z c": 2, "y d": 3, "p q": 2, "p": 9}
    docs = [
        (lang, text)
        for lang in "AB"
        for text, count in counts.items()
        for _ in range(count)
    ]
    top_df = top_collocations(
        mine_collocations(create_df(spark, TEXT_SCHEMA, docs), 2), 3
    )
    assert rows(top_df, "lang", "rank", "phrase") == [
        (lang, *ranked)
        for lang in "AB"
        for ranked in enumerate(["y d", "z c", "￮ b"], 1)
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 7
    phrases_df = create_df(
        spark, "lang string, phrase string, a long", [("en", "x y", phrase_count)]
    )
    totals = [("en", "x", left_count), ("en", "y", right_count)]
    prefixes_df = create_df(spark, "lang string, prefix string, total long", totals)
    scored_df = collocations._score_weakest_splits(phrases_df, prefixes_df)
    assert scored_df.first().score == 2_000_000 * phrase_count // (
        left_count + right_count
    )


@pytest.mark.parametrize(
    "docs", [[], [(None, None)], [("en", " ."), ("en", "too rare")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, docs):
    assert (
        rows(
            top_collocations(mine_collocations(create_df(spark, TEXT_SCHEMA, docs)), 5)
        )
        == []
    )
