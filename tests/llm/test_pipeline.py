"""Test each stage of the corpus pipeline. The low-quality texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from orderscope.llm.stored import store
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key, create_df

LABEL_SCHEMA = "doc_id long, quality int"
CLEAN_DOC_IDS = range(100)
JUNK_DOC_IDS = range(100, 140)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {doc_id: prose(3 + 2 * doc_id, doc_id) for doc_id in CLEAN_DOC_IDS}
    texts |= {
        doc_id: prose(80, doc_id).upper().replace(" ", "!! ") for doc_id in JUNK_DOC_IDS
    }
    texts |= {
        200: texts[90],
        201: replace_random_words(texts[91], 2, 0),
        202: f"{prose(200, 'own')} {texts[30]}",
    }
    texts |= {
        203: texts[99][:300].rpartition(" ")[0],
        **dict(enumerate(EDGE_CASE_TEXTS, start=300)),
    }
    texts[204] = prose(60_000, "very long")
    documents = [
        (n, text, None, f"source{n % 4}", len(text or "")) for n, text in texts.items()
    ]
    edge_cases = [documents[50], (None, prose(50, "nameless"), None, None, None)]
    labels = [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(0, 140, 2)]
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")

    results = {
        "input": with_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, documents + edge_cases)
        )
    }
    docs = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = store(stage(spark, docs, data_dir))
    return results


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert_conflicting_columns_preserved(stages[name].collect())


def test_quality_filter_drops_junk_and_keeps_clean_documents(stages):
    retained_ids = ids(stages["quality_classifier"]).keys()
    assert retained_ids >= {
        *CLEAN_DOC_IDS,
        200,
        201,
        202,
        203,
        204,
        None,
    } and retained_ids.isdisjoint(JUNK_DOC_IDS)


def test_near_duplicate_removal_keeps_one_document_per_cluster(stages):
    dropped = ids(stages["quality_classifier"]) - ids(stages["jaccard_near_duplicates"])
    assert dropped == {50: 1, 200: 1, 201: 1}


def test_substring_dedup_removes_passages_from_later_documents_only(stages):
    before = collect_by_key(stages["jaccard_near_duplicates"])
    after = collect_by_key(stages["substring_dedup"])
    assert {doc_id for doc_id, row in before.items() if after.get(doc_id) != row} == {
        202,
        203,
    }
    assert (after[202].text, after[202].n_chars) == (
        prose(200, "own"),
        len(prose(200, "own")),
    )
    assert 203 not in after


def test_every_copy_in_the_mix_is_packed(stages):
    copy_counts = ids(stages["source_mixing"])
    assert (
        max(copy_counts.values()) == 2
        and copy_counts.keys() <= ids(stages["substring_dedup"]).keys()
    )
    assert ids(stages["packing"].filter("start = 0")) == copy_counts


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
