"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are limited to those that used its script in training. Candidates
are scored on the word's character n-grams, and Viterbi decoding with a switch penalty converts the
scores into spans. The predicted language is the one with the highest expected letter count across
the document's spans. Text is tokenized on whitespace and script changes; scripts written without
spaces are split every few letters.

- Null texts and texts without letters are labelled `und`, with score 0 and no spans. The same
  applies to every text if the model has no languages.
- Words without letters are merged into an adjacent span. Ties are broken by language name, in code
  point order.
- Each prediction depends only on the row's full text, so duplicate rows get identical results.
- Other columns pass through unless they share a name with an output column. Empty input produces
  empty output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from orderscope.llm.arrays import (
    counts_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from orderscope.llm.columns import stash_columns, restore_columns
from orderscope.llm.sampling import sample_per_label
from orderscope.llm.viterbi import decode_spans
from orderscope.llm.words import (
    SLICE_BYTES,
    Words,
    extend_hashes,
    join_words,
    slice_by_bytes,
)
from orderscope.llm.workers import nondeterministic_arrow_udf, limit_arrow_batch_size

UNDETERMINED = "und"
TRAINING_TEXTS = 2000
TRAINING_BYTES = 32 * 2**20
SWITCH_PENALTY = 12.0

# Unicode blocks of the most common scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
UNSPACED_SCRIPTS = ("Thai", "Lao", "Myanmar", "Khmer", "Kana", "Han")

_SCRIPTS = len(SCRIPT_RANGES) + 1
_UNSPACED_BITS = sum(
    2 << list(SCRIPT_RANGES).index(script) for script in UNSPACED_SCRIPTS
)
_UNSPACED_WORD_LETTERS = 4
# Lowest UTF-8 lead byte of any character beyond the first Latin blocks.
_FIRST_OTHER_SCRIPT_BYTE = 0xCD
_MIN_SCRIPT_SHARE = 0.01
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_SMOOTHING = 0.01
# Fixed-point scale for natural-log scores, so that Viterbi path comparisons are exact.
_SCALE = 64
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and a script bitmask for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    docs: DataFrame,
    training_texts: int = TRAINING_TEXTS,
    training_bytes: int = TRAINING_BYTES,
) -> LanguageModel:
    """Fit on `text` and `lang`, sampling full texts per language until either limit is reached."""
    samples = sample_per_label(
        docs, "lang", "text", training_texts, training_bytes
    ).groupBy("lang")
    profiles = samples.applyInArrow(
        _fit_single_language, "lang string, weights binary, scripts int"
    )
    valid_profiles = sorted(row for row in profiles.collect() if row.scripts)
    weights = np.array(
        [np.frombuffer(row.weights, np.int16) for row in valid_profiles]
    ).T.copy()
    scripts = np.array([row.scripts for row in valid_profiles], np.int32)
    return LanguageModel(tuple(row.lang for row in valid_profiles), weights, scripts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns predicted from `text`.

    `score` is the expected fraction of letters in the predicted language. Each span has a `lang`
    and covers the zero-based character range [`start`, `end`). `switch_penalty` is the
    log-likelihood gain required to switch languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    penalty = round(switch_penalty * _SCALE)
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // 8)

    @nondeterministic_arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        script_bits = _build_script_lookup()
        for texts in batches:
            word_batches = (
                _tokenize(texts[rows], script_bits)
                for rows in slice_by_bytes(texts, slice_bytes)
            )
            yield pa.concat_arrays(
                [
                    _identify_batch(words, model, penalty, script_bits)
                    for words in word_batches
                ]
            )

    if model.languages:
        result = identify("text")
    else:
        result = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    fields = {name: col("result")[name] for name in ("lang_pred", "score", "spans")}
    return restore_columns(stash_columns(docs, result=result), docs, **fields)


@dataclass(frozen=True)
class _Vocabulary:
    """The distinct words in a batch, stored as a flat `symbols` array delimited by `offsets`.

    Symbols are code points of lowercase letters and marks. Other characters and word terminators
    are encoded as 0.
    """

    entry_of_word: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, words: Words, script_bits: np.ndarray) -> "_Vocabulary":
        encoded = words.spellings().dictionary_encode()
        entries = pa.concat_arrays(
            [encoded.dictionary, pa.array([b""], pa.large_binary())]
        )
        joined = join_words(entries, np.array([0, len(entries)]))[0].as_py()
        code_points = np.frombuffer(
            joined.decode(errors="replace").lower().encode("utf-32-le"), "<i4"
        )
        offsets = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)
        is_letter = np.char.isalpha(code_points.view("<U1"))
        bits = script_bits[code_points]
        is_mark = (code_points >= 0x0300) & (bits > 1)
        return cls(
            encoded.indices.to_numpy(),
            np.where(is_letter | is_mark, code_points, 0).astype(np.int64),
            offsets,
            segment_sums(is_letter, offsets),
            np.bitwise_or.reduceat(bits * is_letter, offsets[:-1]),
        )

    def ngrams(self) -> Iterable[np.ndarray]:
        """For each n, yield the feature index of the n-gram ending at each symbol (0 if none)."""
        continues_word = np.roll(self.symbols, 1) > 0
        has_ngram = continues_word | (self.symbols > 0)
        hashes = np.zeros_like(self.symbols)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = extend_hashes(
                np.roll(hashes, 1) * continues_word + length, self.symbols
            )
            top_bits = extend_hashes(hashes, 0).view(np.uint64) >> np.uint64(
                64 - _FEATURE_BITS
            )
            yield top_bits.view(np.int64) * has_ngram


def _build_script_lookup() -> np.ndarray:
    """Map each code point to its script's bit flag. Unlisted scripts use the lowest bit."""
    bits = np.ones(0x110000, np.int32)
    for bit_index, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            bits[first : last + 1] = 1 << bit_index
    return bits


def _tokenize(texts: pa.Array, script_bits: np.ndarray) -> Words:
    """Split texts on whitespace, at script changes and at fixed intervals in unspaced scripts."""
    words = Words.of(texts)
    if words.data.max() < _FIRST_OTHER_SCRIPT_BYTE:
        return words
    # Decode each invalid UTF-8 byte as a surrogate to preserve byte offsets.
    decoded = words.data.tobytes().decode(errors="surrogateescape")
    code_points = np.frombuffer(decoded.encode("utf-32-le", "surrogatepass"), "<i4")
    byte_lengths = np.where(
        code_points >> 8 == 0xDC,
        1,
        1 + np.digitize(code_points, (0x80, 0x800, 0x10000)),
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    letter_offsets = counts_to_offsets(byte_lengths)[:-1][is_letter]
    scripts = script_bits[code_points[is_letter]]
    word_indices = np.searchsorted(words.starts, letter_offsets, side="right")
    run_positions = concat_ranges(0, np.diff(run_offsets(word_indices, scripts)))
    starts_word = (
        np.where(
            scripts & _UNSPACED_BITS,
            run_positions % _UNSPACED_WORD_LETTERS,
            run_positions,
        )
        == 0
    )
    split_offsets = letter_offsets[starts_word & ~is_run_start(word_indices)]
    edges = np.sort(np.concatenate([words.edges, split_offsets, split_offsets]))
    return replace(
        words, edges=edges, offsets=np.searchsorted(edges, words.text_starts) // 2
    )


def _fit_single_language(examples: pa.Table) -> pa.Table:
    """Fit the n-gram `weights` and `scripts` bitmask from one language's training sample."""
    texts = examples["text"]
    script_bits = _build_script_lookup()
    ngram_counts = np.zeros(2**_FEATURE_BITS)
    script_counts = np.zeros(_SCRIPTS)
    for rows in slice_by_bytes(texts):
        vocabulary = _Vocabulary.of(_tokenize(texts[rows], script_bits), script_bits)
        # Take the square root of term frequency so a word repeated in spam does not dominate.
        word_weights = np.sqrt(np.bincount(vocabulary.entry_of_word))
        symbol_weights = np.repeat(word_weights, np.diff(vocabulary.offsets))
        for features in vocabulary.ngrams():
            ngram_counts += np.bincount(features, symbol_weights, len(ngram_counts))
        script_counts += word_weights @ (
            (vocabulary.scripts[:, None] >> np.arange(_SCRIPTS)) & 1
        )
    probs = (1 - _SMOOTHING) * ngram_counts / max(
        ngram_counts[1:].sum(), 1
    ) + _SMOOTHING / len(ngram_counts)
    weights = np.rint(np.log(probs) * _SCALE / _MAX_NGRAM_LENGTH).astype(np.int16)
    weights[0] = 0
    script_mask = (
        1 << np.flatnonzero(script_counts > _MIN_SCRIPT_SHARE * script_counts.sum())
    ).sum(dtype=np.int32)
    profile = {
        "lang": examples["lang"][:1],
        "weights": [weights.tobytes()],
        "scripts": [script_mask],
    }
    return pa.table(profile)


def _score_vocabulary(
    vocabulary: _Vocabulary, model: LanguageModel, penalty: int
) -> np.ndarray:
    """Score each distinct word per language, relative to the word's best candidate language."""
    symbol_scores = sum(
        model.weights.take(features, axis=0) for features in vocabulary.ngrams()
    )
    scores = np.add.reduceat(symbol_scores, vocabulary.offsets[:-1], dtype=np.int64)
    is_candidate = (vocabulary.scripts[:, None] & ~model.scripts) == 0
    is_candidate |= ~is_candidate.any(axis=1, keepdims=True)
    scores -= scores.max(axis=1, where=is_candidate, initial=-(2**62), keepdims=True)
    # Clip so one outlier word never outweighs two switch penalties; a script mismatch always does.
    return np.where(is_candidate, scores.clip(-penalty - 1), -2 * penalty - 2).astype(
        np.int32
    )


def _identify_batch(
    words: Words, model: LanguageModel, penalty: int, script_bits: np.ndarray
) -> pa.StructArray:
    vocabulary = _Vocabulary.of(words, script_bits)
    scores = _score_vocabulary(vocabulary, model, penalty).take(
        vocabulary.entry_of_word, axis=0
    )
    span_starts, labels = decode_spans(scores, words.offsets, penalty)
    span_bounds = np.append(span_starts, len(scores))
    letter_counts = segment_sums(
        vocabulary.letters[vocabulary.entry_of_word], span_bounds
    )
    doc_indices = offsets_to_parent_indices(words.offsets)[span_starts]

    span_scores = np.add.reduceat(scores, span_starts, dtype=np.int64) / _SCALE
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    expected_letters = np.zeros((len(words.counts), len(model.languages)))
    np.add.at(
        expected_letters,
        doc_indices,
        odds * (letter_counts / odds.sum(axis=1))[:, None],
    )
    total_letters = expected_letters.sum(axis=1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_starts = to_char_offsets(words.text_starts[doc_indices])
    spans = pa.record_batch(
        {
            "start": (to_char_offsets(words.starts[span_starts]) - doc_starts).astype(
                np.int32
            ),
            "end": (
                to_char_offsets(words.ends[span_bounds[1:] - 1]) - doc_starts
            ).astype(np.int32),
            "lang": lang_codes.take(labels),
        }
    ).filter(letter_counts > 0)
    span_offsets = counts_to_offsets(
        np.bincount(doc_indices[letter_counts > 0], minlength=len(total_letters))
    )
    fields = {
        "lang_pred": lang_codes.take(
            np.where(
                total_letters > 0, expected_letters.argmax(axis=1), len(lang_codes) - 1
            )
        ),
        "score": expected_letters.max(axis=1)
        / np.where(total_letters > 0, total_letters, 1),
        "spans": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
    }
    return pa.record_batch(fields).to_struct_array()
