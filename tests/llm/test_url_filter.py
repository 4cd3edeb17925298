"""Tests for URL rules on handwritten cases and tree model holdout accuracy. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from orderscope.llm import url_filter
from orderscope.llm.recipe import URL_RULES
from orderscope.llm.url_filter import (
    UrlModel,
    entropy,
    evaluate_url_model,
    fit_url_model,
    classify_urls,
    split_by_host,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def create_url_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def generate_labelled_urls(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        name, folder, page = words(3, rng.random())
        if i % 3:
            suffix = rng.choice(["", ".html", "?p=2"])
            yield f"https://{name}.example/{folder}/{page}{suffix}", False
        elif i % 2:
            yield f"http://{name}-{rng.randrange(10**5)}.test/{page}", True
        else:
            yield f"https://{name}.example/{page}?a={rng.random()}&b={folder}&c=1", True


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("https://Example.ORG/en/2", "example.org", "/en/2", "org/", "allow"),
        (
            "http://a.example.org/en/15?x=/",
            "a.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/es/#a?b",
            "example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://a.com/fr/\nb://c", "a.com", "/fr/\nb://c", "com/fr/", "allow"),
        ("?://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        ("http://example.org", "example.org", "", None, "block"),
        ("http://example.org?/", "example.org", "", None, "block"),
        ("http://U@É.org:80/", "u@É.org:80", "/", None, "block"),
        ("example.org/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ] * 2
    block_all_model = fit_url_model(
        create_df(spark, LABELLED_URL_SCHEMA, [("http://a.test/", True)])
    )
    classified_df = classify_urls(
        create_url_df(spark, [row[0] for row in expected]), URL_RULES, block_all_model
    )
    assert_same_rows(classified_df.drop("block_score").collect(), expected)


def test_tree_model_classifies_unseen_urls(spark):
    train_rows = [
        *generate_labelled_urls(600, "known"),
        (None, True),
        ("http://a.test/", None),
    ]
    model = fit_url_model(
        create_df(spark, LABELLED_URL_SCHEMA, train_rows), training_urls=300, trees=4
    )
    edge_cases = [(None, None), ("", None), ("http://a.test/" + "é/" * 50_000, None)]
    test_df = create_df(
        spark,
        LABELLED_URL_SCHEMA,
        [*generate_labelled_urls(200, "unseen"), *edge_cases],
    )
    pages_df = with_conflicting_columns(test_df).selectExpr(
        "*", "1 AS features", "2 AS probability"
    )
    predictions = classify_urls(pages_df, [], model).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 196
    assert all(
        0 <= row.block_score <= 1 and row.probability == 2 for row in predictions
    )
    assert_conflicting_columns_preserved(predictions)
    assert classify_urls(create_url_df(spark, []), URL_RULES, model).collect() == []


def test_model_retains_statistics_for_every_sampled_suffix(spark):
    def build_labelled_urls(hosts):
        return [
            (f"http://{host}.t{n}/", n % 2 == 0)
            for n in range(100, 400)
            for host in hosts
        ]

    model = fit_url_model(
        create_df(spark, LABELLED_URL_SCHEMA, build_labelled_urls("abcde")), trees=1
    )
    assert len(model.suffixes["host"]) == 300
    predictions = classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, build_labelled_urls("z")), [], model
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in predictions)


def test_model_without_labels_allows_all_urls(spark):
    model = fit_url_model(create_df(spark, LABELLED_URL_SCHEMA, []))
    assert (
        classify_urls(create_url_df(spark, ["x://y.test/"]), [], model).first().verdict
        == "allow"
    )


def test_held_out_hosts_are_classified_by_words_not_hyphens(spark):
    rng, labelled_urls = random.Random(0), []
    for i in range(400):
        is_blocked = i % 3 == 0
        topic = rng.choice(
            ["casino", "spam", "pills"] if is_blocked else ["school", "news", "books"]
        )
        name = rng.choice("-.").join([*words(1, i), topic])
        labelled_urls += [
            (f"https://{name}.example/{page}", is_blocked) for page in range(3)
        ]
    train_df, test_df = split_by_host(
        create_df(spark, LABELLED_URL_SCHEMA, labelled_urls)
    )
    hosts = [
        {row.url.split("/")[2] for row in df.collect()} for df in (train_df, test_df)
    ]
    assert not hosts[0] & hosts[1] and train_df.count() + test_df.count() == len(
        labelled_urls
    )

    model = fit_url_model(train_df, trees=2)
    assert tuple(evaluate_url_model(test_df, model).first()) == (test_df.count(), 1, 1)
    expected = {
        "red-cross": "allow",
        "city-library": "allow",
        "casino": "block",
        "spam7": "block",
    }
    pages_df = create_url_df(spark, [f"https://{name}.example/" for name in expected])
    verdicts = {
        row.host: row.verdict for row in classify_urls(pages_df, [], model).collect()
    }
    assert verdicts == {
        f"{name}.example": verdict for name, verdict in expected.items()
    }


def test_precision_and_recall_count_labelled_urls(spark):
    labels = [
        ("a", True),
        ("b", False),
        ("b", False),
        ("c", False),
        ("d", None),
        (None, True),
    ]
    labelled_df = create_df(spark, LABELLED_URL_SCHEMA, labels)
    for blocked_share, expected in [(1.0, (4, 0.25, 1)), (0.0, (4, None, 0))]:
        model = UrlModel(None, blocked_share, {}, {})
        assert tuple(evaluate_url_model(labelled_df, model).first()) == expected


def reference_features(url, model):
    def shannon_entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    def split_nonempty(text, pattern):
        return list(filter(None, re.split(pattern, text)))

    host_and_path, _, query = url.partition("://")[2].partition("#")[0].partition("?")
    host = host_and_path.partition("/")[0].lower()
    path = host_and_path[len(host) :]
    features = [
        *map(
            len,
            (
                url,
                host,
                path,
                query,
                split_nonempty(host, r"\."),
                split_nonempty(path, "/"),
            ),
        )
    ]
    features += [
        sum(map(str.isdigit, text)) / max(len(text), 1) for text in (url, host)
    ]
    features += [
        shannon_entropy(url),
        shannon_entropy(host),
        len(split_nonempty(query, "[&;]")),
        host.count("-"),
        url.count("%"),
    ]
    for component, text in [("host", host.partition(":")[0]), ("path", path.lower())]:
        features += model.suffixes[component].get(
            text.rpartition(".")[2], (0, model.blocked_share)
        )
    for component, text in [("host", host), ("path", f"{path}?{query}".lower())]:
        features.append(
            max(
                model.words[component].get(word, 0)
                for word in re.split(r"[\W\d_]", text)
            )
        )
    return features


def test_features_match_reference_implementation(spark):
    suffix_stats = {"host": {"test": (0.2, 0.9)}, "path": {"html": (0.3, 0.1)}}
    word_block_rates = {
        "host": {"example": 0.3, "casino": 0.8},
        "path": {"html": 0.1, "été": 0.6},
    }
    model = UrlModel(None, 0.4, suffix_stats, word_block_rates)
    urls = [url for url, _ in generate_labelled_urls(60, "plain")]
    urls += [
        None,
        "",
        "no scheme",
        "ftp://Casino7.example.test:21//a%20b/X.HTML?Été=1;b&&c#d?e",
    ]
    url_parts_df = url_filter._with_url_parts(create_url_df(spark, urls), [])
    feature_rows = url_filter._with_features(url_parts_df, model).collect()
    assert len(feature_rows) == len(urls)
    for row in feature_rows:
        assert list(row.features) == pytest.approx(
            reference_features(row.url or "", model)
        )


def test_entropy_in_bits(spark):
    entropy_df = create_url_df(spark, ["", "aaa", "abab", "aab.", "é*cd"]).select(
        entropy(col("url"))
    )
    assert [bits for (bits,) in entropy_df.collect()] == pytest.approx(
        [0, 0, 1, 1.5, 2]
    )
