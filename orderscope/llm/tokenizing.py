"""Encode text as little-endian uint32 token ids, using a `tokenizers` definition."""

import re
import string
import struct
from collections.abc import Callable, Sequence
from itertools import islice

from tokenizers import Tokenizer

ID_BYTES = 4
CACHED_WORDS = 800_000

_MAX_CACHED_WORD_LENGTH = 64
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"[{_LATIN_LETTERS}]+")
_PUNCTUATION = string.punctuation.encode()
_PROBE_TEXT = (
    f" The  cat's\tÉté,\n{_LATIN_LETTERS} x{string.punctuation} 12 a-b ΟΔΟΣ Done.\r\n"
)


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def text_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids, adding no special tokens.

    Most words in a corpus are repeats. If a sample text shows that the tokenizer encodes each word
    independently, the encoder uses a per-word cache, which is several times faster.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_token_ids(encoding.ids)

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_uncached
    encode_word = _WordCache(tokenizer, encode_uncached).__getitem__

    def encode_cached(text: bytes) -> bytes:
        return b"".join(map(encode_word, text.split()))

    return (
        encode_cached
        if encode_cached(_PROBE_TEXT.encode()) == encode_uncached(_PROBE_TEXT.encode())
        else encode_uncached
    )


class _WordCache(dict):
    """Cache of packed token ids, keyed by word.

    Words of only Latin letters go directly to the model, skipping the costlier pipeline steps.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[bytes], bytes]):
        self._encode = encode
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {}
        for letter in _LATIN_LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            self._spelling[ord(letter)] = "".join(piece for piece, _ in pieces)
        self._ascii_spelling = _build_translation_table(self._spelling)

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        if self._ascii_spelling and stripped.isalpha():
            normalized = stripped.translate(self._ascii_spelling).decode()
        else:
            latin_match = _PLAIN_WORD.fullmatch(stripped.decode(errors="replace"))
            normalized = latin_match and latin_match[0].translate(self._spelling)
        if normalized is None:
            ids = self._encode(word)
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = pack_token_ids([token.id for token in self._tokenize(normalized)])
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                self._forget_later_half()
            self[word] = ids
        return ids

    def _forget_later_half(self) -> None:
        """Evict the newest half of the cache, since frequent words tend to be inserted first."""
        oldest_entries = dict(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(oldest_entries)


def _build_translation_table(char_map: dict[int, str]) -> bytes | None:
    """Build a faster `bytes.translate` table if each ASCII letter maps to one ASCII character."""
    normalized_letters = [
        char_map[ord(letter)].encode() for letter in string.ascii_letters
    ]
    if any(len(letter) != 1 for letter in normalized_letters):
        return None
    return bytes.maketrans(string.ascii_letters.encode(), b"".join(normalized_letters))
