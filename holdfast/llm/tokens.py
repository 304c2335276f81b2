"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
import struct
import unicodedata
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 64

_PROBE_TEXT = "It's one  Two,three. 45 naïve?!\n\tÉté: x-ray (end). Слово"
_TRAILING_PUNCTUATION = b".,;:!?"
# Latin, Greek and Cyrillic letters, which are normalised one character at a time.
_LETTERS = [
    letter
    for letter in map(chr, range(0x500))
    if unicodedata.category(letter) in ("Lu", "Ll")
]


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the word vocabulary in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "Give the path of a tokenizer file, or set TOKENIZER_DIR."
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def choose_id_dtype(tokenizer_json: str, *extra_ids: int) -> np.dtype:
    """Return the two- or four-byte little-endian dtype that fits all vocabulary ids and ``extra_ids``."""
    max_id = max([*Tokenizer.from_str(tokenizer_json).get_vocab().values(), *extra_ids])
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


class Encoder(dict):
    """Caching encoder that produces the same ids as tokenizing the full text, without adding special tokens.

    A vocabulary with end-of-word suffixes encodes a word independently of its context, so each distinct word is
    encoded once and cached, which is about ten times faster. Other vocabularies fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str, id_dtype: np.dtype) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._code = id_dtype.char
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._is_wordwise = False
        if (
            getattr(self._model, "end_of_word_suffix", None)
            and self._tokenizer.pre_tokenizer
        ):
            self._spelling = self._model_spelling()
            self._is_plain = re.compile(
                f"[{''.join(map(chr, self._spelling))}]+"
            ).fullmatch
            self._ignores_case = self._spelling[ord("A")] == "a"
            self._is_wordwise = self._word_by_word(
                _PROBE_TEXT.encode()
            ) == self._at_once(_PROBE_TEXT.encode())

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        return self._word_by_word(text) if self._is_wordwise else self._at_once(text)

    def pack(self, ids: list[int]) -> bytes:
        """Pack token ids into bytes using the encoder's integer type."""
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _at_once(self, text: bytes) -> bytes:
        return self.pack(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _model_spelling(self) -> dict[int, str]:
        """Build a translation table from each letter to its normalised, pre-tokenized form inside a word."""
        normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        splits_by_code_point = {
            ord(letter): pre_tokenize(normalize(f"a{letter}a")) for letter in _LETTERS
        }
        return {
            code_point: splits[0][0][1:-1]
            for code_point, splits in splits_by_code_point.items()
            if len(splits) == 1
        }

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        letters = stripped.decode()
        cache_key = stripped.lower() if self._ignores_case else stripped
        if not self._is_plain(letters):
            ids = self._at_once(word)
        elif cache_key != word:
            ids = self[cache_key] + self[word[len(stripped) :]]
        else:
            ids = self.pack(
                [
                    token.id
                    for token in self._model.tokenize(letters.translate(self._spelling))
                ]
            )
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids
