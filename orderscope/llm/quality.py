"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. The difference in compressed
size, normalised by text length, is converted to a probability by a logistic regression fitted on
out-of-fold features.

- Short texts carry little signal, so their scores shrink towards the base rate for short texts.
  Null texts are treated as empty. Long texts are never truncated.
- Labels other than 0 and 1, and labels of missing or empty documents, are ignored. If either class
  has no texts, every score is the smoothed fraction of good labels, or 0.5 if there are no labels.
- A document with both labels counts as an example of each class.
- Each score depends only on the row's text, so duplicate rows get identical results.
- Other columns pass through unless they share a name with an output column. Empty input produces
  empty output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from orderscope.llm.sampling import sample_per_label
from orderscope.llm.stored import store
from orderscope.llm.words import to_utf8_bytes
from orderscope.llm.workers import nondeterministic_arrow_udf, limit_arrow_batch_size

TRAINING_TEXTS = 2000
TRAINING_BYTES = 8 * 2**20
DICTIONARY_BYTES = 110 * 2**10

# Longer chunks compress against their own content, which weakens the signal from the dictionaries.
_CHUNK_BYTES = 512
# Text length at which the compression signal and the prior have equal weight.
_PRIOR_BYTES = 100
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_texts: int = TRAINING_TEXTS,
    training_bytes: int = TRAINING_BYTES,
) -> QualityModel:
    """Fit the model on `text` from `docs` and `quality` from `labels`, joined on `doc_id`.

    For each class, at most `training_texts` distinct full texts, totalling at most
    `training_bytes`, are collected to the driver for training.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    matched_labels = store(
        valid_labels.distinct().join(docs.select("doc_id").distinct(), "doc_id")
    )
    counts = dict(matched_labels.groupBy("quality").count().collect())
    priors = np.array([counts.get(0, 0) + 1, counts.get(1, 0) + 1]) / (
        sum(counts.values()) + 2
    )
    examples = _sample_training_texts(
        docs, matched_labels, training_texts, training_bytes
    )
    if not all(examples):
        return QualityModel((b"", b""), np.array([np.log(priors[1] / priors[0]), 0, 0]))

    # Use equal dictionary sizes to avoid biasing the comparison towards the majority class.
    dict_size = min(
        DICTIONARY_BYTES, *(sum(map(len, texts)) // 2 + 256 for texts in examples)
    )
    features_by_class = [[], []]
    for fold in range(_NUM_FOLDS):
        train_split = [
            [text for i, text in enumerate(texts) if i % _NUM_FOLDS != fold]
            for texts in examples
        ]
        compressors = _build_compressors(
            [_train_dictionary(texts, dict_size) for texts in train_split]
        )
        for label, texts in enumerate(examples):
            features_by_class[label].append(
                _extract_features(texts[fold::_NUM_FOLDS], compressors)
            )
    weights = _calibrate(
        [np.vstack(fold_features) for fold_features in features_by_class], priors
    )
    return QualityModel(
        tuple(_train_dictionary(texts, dict_size) for texts in examples), weights
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the text is good, and `predicted` (1 if `score` >= 0.5)."""
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.withColumn("score", _build_score_column(model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_build_score_column(model) >= min_score)


def _build_score_column(model: QualityModel) -> Column:
    @nondeterministic_arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressors(model.dictionaries)
        for texts in batches:
            yield pa.array(
                _sigmoid(
                    _extract_features(to_utf8_bytes(texts), compressors) @ model.weights
                )
            )

    return score("text")


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> list[list[bytes]]:
    """Collect samples of the bad and good training texts, each in hash order."""
    sampled_labels = broadcast(sample_per_label(labels, "quality", "doc_id", max_texts))
    byte_length = octet_length("text")
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .filter(byte_length.between(1, max_bytes))
    )
    distinct_texts = texts.select("quality", col("text").cast("binary")).distinct()
    cumulative_bytes = F.sum(byte_length).over(
        Window.partitionBy("quality").orderBy(xxhash64("text"))
    )
    within_budget = distinct_texts.select(cumulative_bytes.alias("end"), "*").filter(
        col("end") <= max_bytes
    )
    examples = [[], []]
    for _, label, text in sorted(within_budget.collect()):
        examples[label].append(bytes(text))
    return examples


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split `text` into nearly equal chunks of at most `_CHUNK_BYTES`."""
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[i * len(text) // num_chunks : (i + 1) * len(text) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: Sequence[bytes], dict_size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            dict_size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to a raw-content dictionary.
        return b"\n".join(texts)[:dict_size]


def _build_compressors(dictionaries: Sequence[bytes]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]


def _extract_features(
    texts: Sequence[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the intercept, normalised compressed-size difference and shrinkage weight per text."""
    compress_bad, compress_good = (compressor.compress for compressor in compressors)
    bytes_saved = [
        sum(
            len(compress_bad(chunk)) - len(compress_good(chunk))
            for chunk in _split_into_chunks(text)
        )
        for text in texts
    ]
    smoothed_lengths = np.array([len(text) for text in texts], float) + _PRIOR_BYTES
    return np.column_stack(
        [
            np.ones(len(texts)),
            bytes_saved / smoothed_lengths,
            _PRIOR_BYTES / smoothed_lengths,
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    features_by_class: Sequence[np.ndarray], priors: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling with damped Newton steps, reweighting each class to match its prior.

    Label smoothing and a small L2 penalty make the loss strictly convex with a unique minimum.
    """
    class_counts = np.array([len(rows) for rows in features_by_class])
    features = np.vstack(features_by_class)
    scale = np.maximum(np.sqrt((features**2).mean(axis=0)), 1e-9)
    features = features / scale
    targets = np.repeat(
        [1 / (class_counts[0] + 2), 1 - 1 / (class_counts[1] + 2)], class_counts
    )
    sample_weights = np.repeat(priors * class_counts.sum() / class_counts, class_counts)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return weights / scale
        weights -= step
