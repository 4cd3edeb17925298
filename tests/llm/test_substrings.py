"""Tests for substring deduplication against a reference that indexes every word window."""

import numpy as np
import pytest

from orderscope.llm import stored, suffix_trees
from orderscope.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    prose,
    split_words,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, settings


def expected_words(corpus, window_size):
    def iter_windows(text):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    min_doc_ids = {}
    for doc_id, text in corpus:
        for _, window in iter_windows(text) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in corpus:
        windows = iter_windows(text) if doc_id is not None else ()
        duplicate_starts = [
            pos for pos, window in windows if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        retained_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, len(retained_words) + len(removed_positions), len(
            removed_positions
        ), b" ".join(retained_words)


def actual_words(result):
    return [
        (r.doc_id, r.n_words, r.n_removed, b" ".join(split_words(r.text)))
        for r in result
    ]


@pytest.mark.parametrize("length", [13, 3, 1])
def test_removed_words_match_reference_implementation(spark, monkeypatch, length):
    # Force a shuffle join between the removed spans and their texts, as on a large corpus.
    monkeypatch.setattr(stored, "BROADCAST_LIST_ITEMS", 0)
    base_text = prose(200, "base")
    long_text = prose(40_000, "long")
    words = base_text.split(" ")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, i % 9, i) for i in range(20)),
        *(
            f"in{size} {' '.join(words[50 : 50 + size])} out{size}"
            for size in range(10, 17)
        ),
        *[" ".join(words[:12]), " ".join(words[:13]), " ".join(words[-13:])] * 2,
        *(prose(60, seed, "ab") for seed in range(10)),
        base_text.upper(),
        base_text.replace(" ", "\n\t"),
        "la " * 40,
        "la " * 13,
        f"{prose(20, 'own')} " * 3,
        long_text,
        replace_random_words(long_text, 100, 0),
    ]
    records = [(7 * i % 101 - 20, text) for i, text in enumerate(texts)]
    duplicate_text = prose(30, "twin")
    duplicate_id_records = [
        (500, duplicate_text),
        (500, duplicate_text),
        (500, f"{duplicate_text} {base_text}"),
    ]
    corpus = [*records, records[15], *duplicate_id_records, (None, base_text)]
    docs_df = with_conflicting_columns(create_text_df(spark, corpus)).repartition(3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = remove_duplicate_substrings(docs_df, length).collect()
    assert_same_rows(actual_words(result), expected_words(corpus, length))
    assert_conflicting_columns_preserved(result)


def test_preserves_remaining_whitespace_and_removes_maximal_spans(spark):
    corpus = [
        "a b c d e",
        " x\n\na  b c d\ty z \n",
        "x y\n c d e \n",
        "b c d",
        None,
        " q\r\n",
    ]
    rows_by_id = collect_by_key(
        remove_duplicate_substrings(
            create_text_df(spark, enumerate(corpus)), window_words=3
        )
    )
    expected = ["a b c d e", " x\n\ny z \n", "x y", "", None, " q\r\n"]
    assert [rows_by_id[doc_id].text for doc_id in range(6)] == expected
    spans = [list(map(tuple, rows_by_id[doc_id].removed_spans)) for doc_id in range(6)]
    assert spans == [[], [(1, 4)], [(2, 3)], [(0, 3)], [], []]


def test_frequent_words_and_passages_do_not_skew_buckets(spark, bucket_loads):
    loads = bucket_loads(suffix_trees, "settled")
    # Half of the words shared by each document pair are "the", and every document repeats one window many times.
    corpus = [
        (
            doc_id,
            f"{prose(15, doc_id // 2).replace(' ', ' the ')} own{doc_id} {'la ' * 40}",
        )
        for doc_id in range(1000)
    ]
    result = remove_duplicate_substrings(create_text_df(spark, corpus)).collect()
    assert_same_rows(actual_words(result), expected_words(corpus, 13))
    assert len(loads) == 8 and max(loads) < 1.3 * np.mean(loads)


def test_empty_input_returns_no_rows(spark):
    deduplicated_df = remove_duplicate_substrings(create_text_df(spark, []))
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert deduplicated_df.collect() == []


def test_filtering_result_does_not_evaluate_udf_twice(spark):
    changed_df = remove_duplicate_substrings(create_text_df(spark, [(1, "a")])).filter(
        "n_removed > 0"
    )
    assert get_physical_plan(changed_df).count("ArrowEvalPython") == 1
