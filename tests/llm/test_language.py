"""Test language identification on synthetic languages."""

import itertools
import math
import random
import re
from functools import partial

import numpy as np
import pytest

from orderscope.llm.language import fit_language_model, identify_languages
from orderscope.llm.words import extend_hashes
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    prose,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import create_df

SYLLABLES = {
    "north": ["sk", "jor", "vik", "hal", "en", "ø"],
    "south": ["ci", "ón", "lla", "qui", "en", "a"],
    "east": ["ска", "ов", "ни", "же", "ы"],
}
LABELLED_TEXT_SCHEMA = "text string, lang string"


def sample(lang, count, seed="unseen"):
    return prose(count, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def identify(spark):
    train_rows = [
        (sample(lang, 60, seed), lang) for lang in SYLLABLES for seed in range(20)
    ]
    invalid_rows = [(None, "north"), ("123", "digits"), (sample("east", 9), None)]
    model = fit_language_model(
        create_df(spark, LABELLED_TEXT_SCHEMA, train_rows + invalid_rows)
    )
    assert model.languages == ("east", "north", "south")

    def predict(*texts):
        docs = with_conflicting_columns(create_text_df(spark, enumerate(texts)))
        return sorted(
            identify_languages(docs.selectExpr("*", "'old' AS score"), model).collect()
        )

    return predict


def test_identifies_language_of_unseen_texts(identify):
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    result = identify(
        *(sample(lang, 8, -1 - seed).upper() for seed, lang in enumerate(expected))
    )
    assert [row.lang_pred for row in result] == expected
    assert all(0.9 < row.score <= 1 for row in result)
    assert_conflicting_columns_preserved(result)


def test_spans_split_at_language_boundaries(identify):
    segments = [
        sample("south", 15),
        sample("north", 60),
        sample("east", 1),
        sample("north", 9, 1),
    ]
    text = "  " + "\n".join(segments)
    (row,) = identify(text)
    assert [span.lang for span in row.spans] == ["south", "north", "east", "north"]
    assert [text[span.start : span.end] for span in row.spans] == segments
    letter_counts = [len(segment.replace(" ", "")) for segment in segments]
    assert row.lang_pred == "north"
    assert row.score == pytest.approx(
        (letter_counts[1] + letter_counts[3]) / sum(letter_counts)
    )


def test_single_foreign_word_in_same_script_does_not_split_span(identify):
    (row,) = identify(f"{sample('north', 20)} quillación {sample('north', 20, 1)}")
    assert [span.lang for span in row.spans] == ["north"]


def test_long_text_is_not_truncated(identify):
    (row,) = identify(f"{sample('south', 100_000)} {sample('north', 300_000)}")
    assert (row.lang_pred, len(row.spans)) == ("north", 2)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_not(identify):
    *no_letters, greek, duplicate = identify(
        None, "", " \n", "12 ½ -- \U0001f600", "λόγος", "λόγος"
    )
    assert {(row.lang_pred, row.score, len(row.spans)) for row in no_letters} == {
        ("und", 0.0, 0)
    }
    assert greek.lang_pred in SYLLABLES and greek[1:] == duplicate[1:]
    assert identify(None)[0].lang_pred == "und"
    assert identify() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, []))
    result = identify_languages(create_text_df(spark, [(1, "word")]), model)
    assert list(map(tuple, result.collect())) == [(1, "word", "und", 0.0, [])]


def test_unspaced_text_is_weighted_by_length_and_split_at_script_boundaries(spark):
    def make_unspaced_text(start, count, seed):
        return "".join(
            random.Random(seed).choices([chr(start + n) for n in range(40)], k=count)
        )

    han = partial(make_unspaced_text, 0x4E00)
    thai = partial(make_unspaced_text, 0x0E01)
    generators = {"han": han, "thai": thai, "north": partial(sample, "north")}
    train_rows = [
        (generate(100, seed), lang)
        for lang, generate in generators.items()
        for seed in range(5)
    ]
    latin = sample("north", 20)
    texts = [
        [latin, han(400, -7), "iPhone", han(400, -8), latin],
        [han(300, -9), thai(200, -9)],
    ]
    docs = create_text_df(spark, enumerate(map("".join, texts)))
    result = identify_languages(
        docs, fit_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, train_rows))
    ).collect()
    for row, segments in zip(sorted(result), texts):
        assert [row.text[span.start : span.end] for span in row.spans] == segments
        assert row.lang_pred == "han"
    assert [span.lang for span in row.spans] == [
        "han",
        "thai",
    ] and row.score == pytest.approx(0.6)


def test_ties_resolve_to_first_language_in_code_point_order(spark):
    model = fit_language_model(
        create_df(spark, LABELLED_TEXT_SCHEMA, [("same text", lang) for lang in "baZ"])
    )
    row = identify_languages(create_text_df(spark, [(1, "same")]), model).first()
    assert (row.lang_pred, row.spans[0].lang, row.score) == (
        "Z",
        "Z",
        pytest.approx(1 / 3),
    )


def test_supports_more_than_1000_languages(spark):
    train_rows = [(prose(5, i), f"lang{i}") for i in range(1001)]
    assert (
        len(
            fit_language_model(
                create_df(spark, LABELLED_TEXT_SCHEMA, train_rows)
            ).languages
        )
        == 1001
    )


def reference_word_scores(word, model, penalty):
    def extend_hash(value, code_point):
        return extend_hashes(np.array([value]), code_point).item()

    def hash_ngram(end, length):
        prefix_hash = hash_ngram(end - 1, length - 1) if end and length > 1 else 0
        return extend_hash(prefix_hash + length, code_points[end])

    code_points = [*map(ord, word.lower()), 0]
    hashes = [
        hash_ngram(end, length)
        for end in range(len(code_points))
        for length in (1, 2, 3, 4)
    ]
    scores = sum(
        model.weights[extend_hash(value, 0) % 2**64 >> 47].astype(int)
        for value in hashes
    )
    script_mask = [
        (lang == "east") == (code_points[0] >= 0x400) for lang in model.languages
    ]
    relative_scores = np.maximum(scores - scores[script_mask].max(), -penalty - 1)
    return np.where(script_mask, relative_scores, -2 * penalty - 2)


def reference_identify_language(text, model, penalty=12 * 64):
    words = list(re.finditer(r"\S+", text))
    labels = range(len(model.languages))
    scores = [reference_word_scores(word[0], model, penalty) for word in words]
    paths = [(0, []) for _ in labels]
    for score in scores:
        best_score, best_path = max(paths, key=lambda path: path[0])
        predecessors = [
            p if p[0] >= best_score - penalty else (best_score - penalty, best_path)
            for p in paths
        ]
        paths = [
            (total + score[i], [*path, i])
            for i, (total, path) in zip(labels, predecessors)
        ]
    path = max(paths, key=lambda path: path[0])[1]
    spans = []
    letter_counts = np.zeros(len(labels))
    for label, run in itertools.groupby(range(len(words)), key=path.__getitem__):
        indices = list(run)
        logits = sum(scores[i] for i in indices) / 64
        odds = np.exp(logits - logits.max())
        letter_counts += odds / odds.sum() * sum(len(words[i][0]) for i in indices)
        spans.append(
            (
                words[indices[0]].start(),
                words[indices[-1]].end(),
                model.languages[label],
            )
        )
    return (
        model.languages[letter_counts.argmax()],
        letter_counts.max() / letter_counts.sum(),
        spans,
    )


def test_mixed_language_texts_match_reference_including_ties(spark):
    train_rows = [(sample(lang, 600, "known"), lang) for lang in SYLLABLES]
    model = fit_language_model(
        create_df(
            spark, LABELLED_TEXT_SCHEMA, [*train_rows, (train_rows[0][0], "twin")]
        )
    )
    rng = random.Random(0)

    def make_mixed_text():
        langs = rng.choices(list(SYLLABLES), k=rng.randint(1, 6))
        return " ".join(sample(lang, rng.randint(1, 9), rng.random()) for lang in langs)

    docs = create_text_df(spark, [(doc_id, make_mixed_text()) for doc_id in range(60)])
    for row in identify_languages(docs, model).collect():
        lang, score, spans = reference_identify_language(row.text, model)
        assert (row.lang_pred, list(map(tuple, row.spans))) == (lang, spans)
        assert math.isclose(row.score, score)
