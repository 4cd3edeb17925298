"""URL filtering with curated rules, falling back to gradient-boosted trees when no rule matches.

The host runs from the first `://` to the next `/`, `?`, `#` or the end, with ASCII lower-cased.
The path runs from there to `?`, `#` or the end. The model uses only lexical features: lengths,
depth, digit ratios, entropy, parameter counts, and target-encoded suffixes and words. The caller
supplies the labels; use `split_by_host` and `evaluate_url_model` to measure generalisation.

- A null URL, or one without `://`, has an empty host and path and matches no rule.
- A model trained on a single class always predicts it. Without labels it allows everything.
- Each result depends only on the row's full URL, so duplicate rows get identical results.
- Other columns pass through unless an output column has the same name. Empty input stays empty.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from orderscope.llm.columns import stash_columns, restore_columns, uniform
from orderscope.llm.sampling import sample_per_label
from orderscope.llm.stored import store
from orderscope.llm.workers import nondeterministic_arrow_udf

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 50_000
MAX_TRAINING_BYTES = 16 * 2**20
NUM_TREES = 12
TREE_DEPTH = 4

# Target-encoding a suffix with fewer training URLs would leak their labels.
_MIN_URLS_PER_SUFFIX = 5
# The same leakage applies to a word that appears on only one host.
_MIN_HOSTS_PER_WORD = 2
_URLS_PER_TRAINING_TASK = 25_000
_SUFFIX_SCHEMA = pa.schema(
    {"suffix": pa.string(), "statistics": pa.list_(pa.float64())}
)


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT classifier and its target encodings, keyed by URL part ("host" or "path").

    `suffixes` maps each suffix to its relative frequency and block rate among labelled URLs.
    `words` maps each word to its block rate across the hosts that use it.
    """

    trees: GBTClassificationModel | None
    blocked_share: float
    suffixes: Mapping[str, Mapping[str, tuple[float, float]]]
    words: Mapping[str, Mapping[str, float]]


def fit_url_model(
    df: DataFrame,
    training_urls: int = MAX_TRAINING_URLS,
    trees: int = NUM_TREES,
    tree_depth: int = TREE_DEPTH,
    training_bytes: int = MAX_TRAINING_BYTES,
) -> UrlModel:
    """Fit a model on `url` and the boolean label `blocked`, ignoring rows where either is null.

    Sampling stops for each label once it reaches `training_urls` rows or `training_bytes` bytes.
    """
    totals = dict(
        df.select("url", "blocked").dropna().groupBy("blocked").count().collect()
    )
    blocked_share = totals.get(True, 0) / max(sum(totals.values()), 1)
    if len(totals) < 2:
        return UrlModel(None, blocked_share, {}, {})

    sampled_urls = sample_per_label(df, "blocked", "url", training_urls, training_bytes)
    sample = store(_with_url_parts(sampled_urls, []))
    sample_counts = dict(sample.groupBy("blocked").count().collect())
    # Class weights correct for the different sampling rates of the two labels.
    weight = when(col("blocked"), blocked_share / sample_counts.get(True, 1)).otherwise(
        (1 - blocked_share) / sample_counts.get(False, 1)
    )
    examples = sample.withColumns(
        {"label": col("blocked").cast("double"), "weight": weight}
    )
    suffixes = {
        part: _suffix_statistics(examples, part) for part in _extract_suffixes()
    }
    words = {part: _word_statistics(examples, part) for part in _extract_words()}
    model = UrlModel(None, blocked_share, suffixes, words)
    size = sum(sample_counts.values())
    repartitioned = examples.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "url"
    )
    feature_df = _with_features(repartitioned, model)
    train_df = store(
        feature_df.select("url", "label", (weight * size).alias("weight"), "features")
    )
    # Fixed partitioning and row order make the split points, and so the trees, reproducible.
    num_tasks = 1 + size // _URLS_PER_TRAINING_TASK
    sorted_df = train_df.repartitionById(num_tasks, F.hash("url")).sortWithinPartitions(
        "url", "label"
    )
    classifier = GBTClassifier(
        weightCol="weight", maxIter=trees, maxDepth=tree_depth, stepSize=0.3, seed=0
    )
    return replace(model, trees=classifier.fit(sorted_df))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_score`, derived from `url`.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches,
    the URL is blocked when its score exceeds 0.5.
    """
    df = _with_url_parts(stash_columns(pages, url=col("url")), rules)
    score = lit(model.blocked_share)
    if model.trees:
        df = model.trees.transform(_with_features(df, model))
        score = vector_to_array(col("probability"))[1]
    return restore_columns(
        df,
        pages,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", when(score > 0.5, BLOCK).otherwise(ALLOW)),
        block_score=score,
    )


def split_by_host(
    df: DataFrame, test_fraction: float = 1 / 3
) -> tuple[DataFrame, DataFrame]:
    """Split rows into train and test sets, holding out about `test_fraction` of the hosts.

    URLs on the same host are similar, so a split by URL would reward memorising hosts.
    """
    is_test = uniform(_parts()["host"]) < test_fraction
    return df.filter(~is_test), df.filter(is_test)


def evaluate_url_model(df: DataFrame, model: UrlModel) -> DataFrame:
    """Return one row with the count of labelled `urls` and blocked-class `precision` and `recall`.

    Evaluates the model alone, without rules. A metric is null if its denominator is zero.
    """
    predictions = classify_urls(df.select("url", "blocked").dropna(), [], model)
    predicted_positive = col("verdict") == BLOCK
    actual_positive = col("blocked")
    true_positives = count_if(predicted_positive & actual_positive)
    return predictions.agg(
        F.count("*").alias("urls"),
        try_divide(true_positives, count_if(predicted_positive)).alias("precision"),
        try_divide(true_positives, count_if(actual_positive)).alias("recall"),
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of `text`, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(F.replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_remove(array_distinct(split(text, "")), "")
    return zeroifnull(aggregate(characters, lit(0.0), add_term))


def _parts() -> dict[str, Column]:
    url, pattern = coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)"
    host, path, query = (regexp_extract(url, pattern, group) for group in (1, 2, 3))
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"host": lower_host, "path": path, "query": query}


def _with_url_parts(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `host`, `path`, `query` and the best matching `rule` (a `name`, `verdict` struct)."""
    parsed = urls.withColumns(_parts())

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    return parsed.withColumn(
        "rule", coalesce(*map(match_rule, longest_first), null_rule)
    )


def _extract_suffixes() -> dict[str, Column]:
    """Extract the top-level domain and the file extension, each an empty string if absent."""
    return {
        "host": regexp_extract("host", r"\.([^.:]{1,63})(:\d*)?\z", 1),
        "path": lower(regexp_extract("path", r"\.(\w{1,16})\z", 1)),
    }


def _suffix_statistics(
    examples: DataFrame, part: str
) -> dict[str, tuple[float, float]]:
    stats = examples.groupBy(_extract_suffixes()[part].alias("suffix")).agg(
        F.count("*").alias("urls"),
        F.round(F.sum("weight"), 6).alias("share"),
        F.round(F.sum(col("weight") * col("label")) / F.sum("weight"), 6).alias(
            "blocked"
        ),
    )
    frequent_suffixes = stats.filter(col("urls") >= _MIN_URLS_PER_SUFFIX)
    return {row.suffix: (row.share, row.blocked) for row in frequent_suffixes.collect()}


def _extract_words() -> dict[str, Column]:
    """Extract runs of three or more letters from the host, and from the path and query."""
    texts = {"host": col("host"), "path": lower(concat_ws("?", "path", "query"))}
    pattern = lit(r"\p{L}{3,}")
    return {part: regexp_extract_all(text, pattern, 0) for part, text in texts.items()}


def _word_statistics(examples: DataFrame, part: str) -> dict[str, float]:
    """Return each word's block rate, weighting hosts equally.

    Smoothing with one extra allowed host prevents overconfident rates for rare words.
    """
    words = examples.select(
        "host", "label", explode(_extract_words()[part]).alias("word")
    )
    host_rates = words.groupBy("word", "host").agg(avg("label").alias("vote"))
    stats = host_rates.groupBy("word").agg(
        F.count("*").alias("hosts"),
        F.round(F.sum("vote") / (F.count("*") + 1), 6).alias("blocked"),
    )
    return dict(
        stats.filter(col("hosts") >= _MIN_HOSTS_PER_WORD).drop("hosts").collect()
    )


def _max_word_score(
    spark: SparkSession, words: Column, block_rates: Mapping[str, float]
) -> Column:
    """Return the highest block rate among `words`, or 0 if none is in `block_rates`."""
    lookup = pa.array(list(block_rates), pa.string()), np.array(
        [*block_rates.values(), 0.0]
    )
    broadcast_lookup = spark.sparkContext.broadcast(lookup)

    @nondeterministic_arrow_udf("double")
    def max_block_rate(batch: pa.Array) -> pa.Array:
        vocabulary, rates = broadcast_lookup.value
        word_ids = pc.index_in(pc.list_flatten(batch), vocabulary).fill_null(
            len(vocabulary)
        )
        row_indices = pc.list_parent_indices(batch).to_numpy()
        max_rates = np.zeros(len(batch))
        np.maximum.at(max_rates, row_indices, rates[word_ids.to_numpy()])
        return pa.array(max_rates)

    return max_block_rate(words)


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add the `features` vector.

    The suffix and word lookups are safe to broadcast because the training sample is bounded.
    """
    url, host, path, query = coalesce("url", lit("")), *map(
        col, ("host", "path", "query")
    )

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    features = [
        *map(length, (url, host, path, query)),
        count(host, r"[^.]+"),
        count(path, r"[^/]+"),
        *(count(text, r"\d") / greatest(length(text), lit(1)) for text in (url, host)),
        *map(entropy, (url, host)),
        count(query, r"[^&;]+"),
        count(host, "-"),
        count(url, "%"),
    ]
    for part, suffix in _extract_suffixes().items():
        suffix_stats = model.suffixes[part]
        columns = {
            "suffix": list(suffix_stats),
            "statistics": list(suffix_stats.values()),
        }
        stats_df = df.sparkSession.createDataFrame(
            pa.table(columns, schema=_SUFFIX_SCHEMA)
        )
        lookup_df = stats_df.toDF(f"{part}_suffix", f"{part}_statistics")
        df = df.join(broadcast(lookup_df), suffix == col(f"{part}_suffix"), "left")
        stats = coalesce(f"{part}_statistics", lit([0.0, model.blocked_share]))
        features += [stats[0], stats[1]]
    for part, words in _extract_words().items():
        features.append(_max_word_score(df.sparkSession, words, model.words[part]))
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return df.withColumn("features", vector)
