"""Test the compression classifier's held-out accuracy. The low-quality texts are synthetic."""

import numpy as np
import pytest
import zstandard

from orderscope.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    prose,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, create_df, rows

LABEL_SCHEMA = "doc_id long, quality int"


def junk(count, seed):
    text = prose(count, seed)
    return text.upper().replace(" ", "!! ") if seed % 2 else text.replace(" ", "### | ")


def example(doc_id):
    return (prose if doc_id % 3 else junk)(40 + doc_id % 200, doc_id)


@pytest.fixture(scope="module")
def model(spark):
    docs = create_text_df(
        spark, [*((doc_id, example(doc_id)) for doc_id in range(300)), (300, None)]
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    edge_cases = [*labels[:9], (1, None), (2, 7), (None, 0), (300, 0), (999, 0)]
    return fit_quality_model(
        with_conflicting_columns(docs),
        create_df(spark, LABEL_SCHEMA, labels + edge_cases),
    )


def test_classifies_unseen_texts_with_calibrated_scores(spark, model):
    docs = create_text_df(
        spark, ((doc_id, example(doc_id)) for doc_id in range(1000, 1300))
    )
    scored = score_quality(docs, model).collect()
    assert all(
        row.predicted == (row.doc_id % 3 > 0) == (row.score >= 0.5) for row in scored
    )
    assert np.mean([row.score for row in scored]) == pytest.approx(2 / 3, abs=0.02)
    filtered = filter_by_quality_score(with_conflicting_columns(docs), model).collect()
    assert sorted(row.doc_id for row in filtered) == [
        n for n in range(1000, 1300) if n % 3
    ]
    assert_conflicting_columns_preserved(filtered)


def test_scores_edge_case_and_very_long_texts(spark, model):
    mostly_junk = f"{prose(20_000, 1)} {junk(200_000, 1)}"
    docs = create_text_df(
        spark, enumerate([mostly_junk, prose(200_000, 2), *EDGE_CASE_TEXTS])
    )
    scored = collect_by_key(
        score_quality(docs.selectExpr("*", "'old' AS score"), model)
    )
    assert (scored[0].predicted, scored[1].predicted) == (0, 1)
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert scored[2].score == scored[3].score
    assert score_quality(create_text_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(3, 0)], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = create_text_df(spark, ((doc_id, example(doc_id)) for doc_id in range(4)))
    scored = score_quality(
        docs, fit_quality_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert [value for (value,) in rows(scored, "score")] == pytest.approx([score] * 4)


def test_fits_with_one_short_example_per_class(spark):
    docs = create_text_df(spark, [(1, "fine"), (2, "!!!")])
    scored = score_quality(
        docs, fit_quality_model(docs, create_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0)]))
    )
    assert all(0 <= value <= 1 for (value,) in rows(scored, "score"))


def test_conflicting_labels_produce_neutral_scores(spark):
    docs = create_text_df(spark, ((doc_id, example(doc_id)) for doc_id in range(12)))
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        ((doc_id, label) for doc_id in range(12) for label in (0, 1)),
    )
    scored = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert [row.score for row in scored] == pytest.approx([0.5] * 12)


def test_score_is_logistic_function_of_bytes_saved(spark, model):
    def get_compressed_size(text: bytes, dictionary: bytes) -> int:
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return len(compressor.compress(text[:512])) + len(
            compressor.compress(text[512:])
        )

    texts = [
        generate(400, 1001).encode("ascii", "ignore")[:1024]
        for generate in (prose, junk)
    ]
    bad_dict, good_dict = model.dictionaries
    bytes_saved = [
        get_compressed_size(text, bad_dict) - get_compressed_size(text, good_dict)
        for text in texts
    ]
    margins = np.array(
        [model.weights @ [1, gain / 1124, 100 / 1124] for gain in bytes_saved]
    )
    scored = score_quality(
        create_text_df(spark, enumerate(map(bytes.decode, texts))), model
    )
    actual = [score for _, score in rows(scored, "doc_id", "score")]
    assert actual == pytest.approx(1 / (1 + np.exp(-margins)))
