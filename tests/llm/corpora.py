"""Helpers for small test corpora. Synthetic text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "_0",
    "size",
    "set_id",
    "text_id",
    "number",
    "task",
    "draw",
    "cut",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "42 !?",
    "nul\x00 no\u00a0break \U0001f600 e\u0301",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tar",
    "ven",
    "dor",
    "pil",
    "qué",
    "zo",
    "ri",
]


def words(count: int, seed: object, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object, syllables: Sequence[str] = _SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def spark_hash(*values: bytes) -> int:
    """Compute Spark's signed `xxhash64` of the given byte strings."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def create_text_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(
    result_rows: Iterable, except_for: Sequence[str] = ()
) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in except_for
    ]
    assert {row[name] for row in result_rows for name in preserved_columns} == {"mine"}
