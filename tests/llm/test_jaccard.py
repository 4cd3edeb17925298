"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from orderscope.llm import token_groups
from orderscope.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from orderscope.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    prose,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows


def shingles(text, length=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, bool(words)))
    return frozenset(tuple(words[start : start + length]) for start in starts)


def find_similar_pairs(shingle_sets, threshold_percent):
    for left, right in itertools.combinations(filter(None, shingle_sets), 2):
        overlap = len(left & right)
        if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
            yield left, right


def expected_components(corpus):
    labels = {}
    for doc_id, text in corpus:
        if doc_id is not None and shingles(text):
            labels[shingles(text)] = min(doc_id, labels.get(shingles(text), doc_id))
    edges = list(find_similar_pairs(labels, 75))
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in corpus]
    return [
        (i, len(s), None if i is None else labels.get(s, i)) for i, s in doc_shingles
    ]


@pytest.fixture(scope="module")
def corpus():
    base = prose(100, "base")
    long_text = prose(30_000, "long")
    passage = prose(40, "passage")
    edit_chain = [prose(80, "drift")]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(replace_random_words(base, i % 6, i) for i in range(150)),
        *(f"{passage} {prose(extra, extra)}" for extra in range(1, 40)),
        *(prose(30, seed) for seed in range(20)),
        long_text,
        replace_random_words(long_text, 500, 0),
        replace_random_words(long_text, 3000, 1),
        # Sharing three of four shingles is exactly at the threshold; lowercasing is ASCII-only.
        "a b c d e f g",
        "A  B\tC\nD E F G h",
        "b c d e f g i",
        "Two Words",
        "two words",
        "two words more",
        "été",
        "Été",
    ]
    records = [(7 * i % 401 - 20, text) for i, text in enumerate(texts)]
    return [*records, records[40], (500, edit_chain[0]), (500, "alone"), (None, base)]


@pytest.mark.parametrize("group_sets", [256, 7])
def test_components_match_brute_force(spark, corpus, monkeypatch, group_sets):
    monkeypatch.setattr(token_groups, "GROUP_SETS", group_sets)
    result = jaccard_components(
        with_conflicting_columns(create_text_df(spark, corpus)).repartition(3)
    )
    assert_same_rows(result.collect(), expected_components(corpus))


def test_join_returns_all_similar_pairs_of_distinct_sets(spark, corpus, monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_SETS", 16)
    records = sorted((doc_id, text or "") for doc_id, text in corpus[:-4])
    min_ids = {shingles(text, 3): doc_id for doc_id, text in reversed(records)}
    pairs = [
        (
            *sorted([min_ids[left], min_ids[right]]),
            len(left & right) / len(left | right),
        )
        for left, right in find_similar_pairs(min_ids, 60)
    ]
    members = [
        (i, min_ids[shingles(text, 3)] if text.strip() else i) for i, text in records
    ]
    joined = jaccard_join(
        create_text_df(spark, records), threshold=0.6, shingle_words=3
    )
    assert_same_rows(joined.pairs.collect(), pairs)
    assert rows(joined.members) == members


@pytest.fixture
def visits(monkeypatch) -> list:
    """Record the groups probed by each subsequent join, along with their queries."""
    probed_groups = []
    original_links = token_groups._links

    def links_spy(groups, *args):
        probed_groups.append(groups)
        return original_links(groups, *args)

    monkeypatch.setattr(token_groups, "_links", links_spy)
    return probed_groups


def test_randomly_truncated_and_padded_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_SETS", 12)
    rng, records = random.Random(0), []
    for doc_id in range(500):
        words = prose(70, "uneven").split()[rng.randrange(12) :]
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices("xy", k=rng.randrange(3))
        records.append((doc_id, " ".join(words)))
    expected = expected_components(records)
    assert len({component for *_, component in expected}) > 50
    assert_same_rows(
        jaccard_components(create_text_df(spark, records)).collect(), expected
    )


def test_heavily_edited_copies_probe_only_groups_with_shared_edits(
    spark, monkeypatch, visits
):
    monkeypatch.setattr(token_groups, "GROUP_SETS", 16)
    base = prose(200, "loose").split()

    def make_variant(version):
        return " ".join(
            f"v{version}" if i % 25 == 9 else word for i, word in enumerate(base)
        )

    near_duplicates = [
        replace_random_words(" ".join(base), 1, seed) for seed in range(400)
    ]
    variants = [
        f"{make_variant(version)} {suffix}"
        for version in range(300)
        for suffix in ("one", "two")
    ]
    result = jaccard_components(
        create_text_df(spark, enumerate(near_duplicates + variants))
    )
    assert rows(result, "doc_id", "component_id") == [
        (doc_id, 0 if doc_id < 400 else doc_id - doc_id % 2) for doc_id in range(1000)
    ]
    assert visits[0].select(explode("queries")).count() <= 300


def test_token_union_bound_prunes_groups_for_templated_texts(
    spark, monkeypatch, visits
):
    monkeypatch.setattr(token_groups, "GROUP_SETS", 4)
    monkeypatch.setattr(token_groups, "TILE_FAMILIES", 2)
    candidate_counts = []
    original_qualified = token_groups._qualified

    def qualified_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_qualified(candidates, *args)

    monkeypatch.setattr(token_groups, "_qualified", qualified_spy)
    rng = random.Random(0)
    passages = [prose(40, seed) for seed in range(16)]
    texts = [
        (doc_id, " ".join(rng.sample(passages, rng.randint(4, 6))))
        for doc_id in range(400)
    ]
    expected = expected_components(texts)
    assert 50 < len({component for *_, component in expected}) < 400
    assert_same_rows(
        jaccard_components(create_text_df(spark, texts)).collect(), expected
    )

    probes = visits[0].select(explode("queries").alias("query"), "tokens").collect()
    assert 0 < len(probes) < candidate_counts[0] / 2
    assert all(
        4 * len({*query.tokens} & {*union}) >= 3 * query.size for query, union in probes
    )


def test_self_join_on_hot_token_emits_each_pair_once_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(token_groups, "TILE_FAMILIES", 20)
    cells = spark.range(600).selectExpr(
        "if(id < 200, -1, id div 2) AS token", "id AS family"
    )
    pairs = token_groups._self_join_on_token(cells)
    assert (
        pairs.count()
        == pairs.select("family", "other_family").distinct().count()
        == 200**2 + 800
    )
    assert (
        pairs.groupBy("token", "row", "column").count().agg(F.max("count")).first()[0]
        <= 40**2
    )


def test_two_near_duplicate_clusters_in_one_family_each_get_a_leader(
    spark, monkeypatch, visits
):
    monkeypatch.setattr(token_groups, "GROUP_SETS", 16)
    find_families = token_groups.find_families
    monkeypatch.setattr(
        token_groups,
        "find_families",
        lambda sets: find_families(sets).withColumn("family", lit(0)),
    )
    records = [
        (doc_id, replace_random_words(prose(120, doc_id % 2), 1, doc_id))
        for doc_id in range(600)
    ]
    result = jaccard_components(create_text_df(spark, records))
    assert rows(result, "doc_id", "component_id") == [
        (doc_id, doc_id % 2) for doc_id in range(600)
    ]
    assert visits[0].count() == 0


def test_skewed_join_keys_are_salted_without_changing_results(
    spark, corpus, monkeypatch, writes
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(joins, "_BYTES_PER_ROW", 0)
    monkeypatch.setattr(joins, "SALTS", 8)
    monkeypatch.setattr(token_groups, "GROUP_SETS", 16)
    near_duplicates = [
        (1000 + i, replace_random_words(prose(120, "hot"), 1, i)) for i in range(150)
    ]
    skewed_corpus = [
        *corpus,
        *near_duplicates,
        *((2000 + i, "an exact copy") for i in range(150)),
    ]
    result = jaccard_components(create_text_df(spark, skewed_corpus))
    assert_same_rows(result.collect(), expected_components(skewed_corpus))
    plans = "".join([get_physical_plan(result), *(write.plan for write in writes)])
    salted_keys = set(re.findall(r"(\w+)#\d+L, _salt#\d+, 42\)", plans))
    assert salted_keys >= {"set_id", "token", "family", "cell", "other", "component"}


def test_large_cluster_deduplicates_to_one_document_without_probing_groups(
    spark, visits
):
    base = prose(120, "flood")
    cluster = [
        (doc_id, replace_random_words(base, 1, doc_id)) for doc_id in range(10, 2000)
    ]
    edge_cases = [
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, None),
        (None, base),
        (None, base),
    ]
    int_id_docs = create_text_df(spark, cluster + edge_cases).selectExpr(
        "int(doc_id) AS doc_id", "text"
    )
    docs = with_conflicting_columns(int_id_docs)
    deduplicated = drop_near_duplicates(docs)
    assert [groups.count() for groups in visits] == [0]
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id") == [(1,), (2,), (3,), (10,), (None,), (None,)]
    assert_conflicting_columns_preserved(deduplicated.collect())


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(create_text_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.5}, {"shingle_words": 0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        jaccard_components(create_text_df(spark, []), **options)
