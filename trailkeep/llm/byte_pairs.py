"""Fast text encoding with a Hugging Face `tokenizers` definition file.

In plain byte-level BPE, tokens never cross word boundaries. Each distinct word is therefore encoded
once per task, and letter-only words go directly to the BPE model. Other tokenizer types fall back
to encoding full texts. In both cases the ids match the library's output without special tokens,
truncation or padding.
"""

import codecs
import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trailkeep.llm.batches import TOKEN_IDS_TYPE, WordEncoder

# An optional space followed by Latin, Greek or Cyrillic letters. Never split by the pre-tokenizer.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-џ]+")

# Punctuation that never shares a token with a letter. Excludes the apostrophe, which can ("it's").
_PUNCTUATION = '!"#$%&()*+,-.:;=?@[]{}'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_ATOMIC_TOKEN = re.compile(rf"<[^\s{re.escape(_PUNCTUATION)}]+>")

# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 upward.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def keeps_words_apart(tokenizer_json: str) -> bool:
    """Check that the tokenizer is plain byte-level BPE with no added tokens in or across words."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            _ATOMIC_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Text encoder built from tokenizer JSON. Set `by_words` only if `keeps_words_apart` holds."""

    def __init__(self, tokenizer_json: str, by_words: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encode_words = partial(_encode_words, self._tokenizer)
        self._by_words = (
            WordEncoder(_find_safe_splits, encode_words) if by_words else None
        )

    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_words:
            return self._by_words(texts.cast(pa.binary()).to_pylist())
        return pa.array(
            [_encode_text(self._tokenizer, text) for text in texts.to_pylist()],
            TOKEN_IDS_TYPE,
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    tokenize = tokenizer.model.tokenize
    map_bytes = codecs.charmap_decode
    return [
        (
            [
                token.id
                for token in tokenize(
                    map_bytes(word.encode(), "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
            if _PLAIN_WORD.fullmatch(word)
            else _encode_text(tokenizer, word)
        )
        for word in words
    ]


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Find byte offsets where the pre-tokenizer always splits. Covers common cases only."""
    return np.concatenate(
        (*_find_whitespace_splits(data), *_find_punctuation_splits(data))
    )


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _find_whitespace_splits(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find split offsets before and after whitespace.

    Splits occur before a space or line feed that follows a visible character, and after a single
    line feed between two visible characters. Only ASCII and U+00C0 to U+07FF count as visible.
    """
    visible = _between(data, 0x21, 0x7E)
    is_two_byte_lead = _between(data, 0xC3, 0xDF)
    current = data[2:-1]
    after_visible = visible[1:-2] | is_two_byte_lead[:-3]
    line_feed = after_visible & (current == ord("\n"))
    before = np.flatnonzero(line_feed | (after_visible & (current == ord(" "))))
    after = np.flatnonzero(line_feed & (visible[3:] | is_two_byte_lead[3:]))
    return before + 2, after + 3


def _find_punctuation_splits(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find split offsets between punctuation and an adjacent Latin or Cyrillic letter."""

    def is_ascii_letter(offsets: np.ndarray) -> np.ndarray:
        return _between(data[offsets] | 0x20, ord("a"), ord("z"))

    def starts_two_byte_letter(offsets: np.ndarray) -> np.ndarray:
        is_lead_byte = _between(data[offsets], 0xC3, 0xC8) | _between(
            data[offsets], 0xD0, 0xD1
        )
        # Exclude the multiplication and division signs, which fall in the same range.
        return is_lead_byte & ~np.isin(data[offsets + 1], (0x97, 0xB7))

    punct_idx = np.flatnonzero(_IS_PUNCTUATION.take(data[2:-2])) + 2
    before = punct_idx[
        is_ascii_letter(punct_idx - 1) | starts_two_byte_letter(punct_idx - 2)
    ]
    after = punct_idx[
        is_ascii_letter(punct_idx + 1) | starts_two_byte_letter(punct_idx + 1)
    ]
    return before, after + 1
