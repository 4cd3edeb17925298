"""Tests that cached word encoding matches the tokenizer's IDs regardless of cache state."""

import random
import string

import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer, normalizers

from orderscope.llm import tokenizing
from orderscope.llm.recipe import resolve_tokenizer_file
from orderscope.llm.tokenizing import pack_token_ids, text_encoder

ALPHABET = string.ascii_letters * 3 + string.punctuation + "éÑßÿΣ漢07\t\n" + " " * 30


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_file())


def assert_token_ids_match(tokenizer: Tokenizer) -> None:
    unpickled_encoder_factory = cloudpickle.loads(cloudpickle.dumps(text_encoder))
    encode = unpickled_encoder_factory(tokenizer.to_str())
    rng = random.Random(0)
    assert encode.__name__ == "by_word"
    for _ in range(5000):
        text = "".join(rng.choices(ALPHABET, k=rng.randrange(40)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == pack_token_ids(expected), text


@pytest.mark.parametrize("cached_words", [1, 50, 10**6])
def test_token_ids_are_independent_of_cache_size(tokenizer, monkeypatch, cached_words):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", cached_words)
    assert_token_ids_match(tokenizer)


def test_supports_one_to_many_character_normalization(tokenizer):
    steps = [tokenizer.normalizer, normalizers.Replace("x", "ks")]
    tokenizer.normalizer = normalizers.Sequence(steps)
    assert_token_ids_match(tokenizer)
