"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trailkeep.llm.batches import sizes_to_offsets

# The base of the polynomial hash. It is odd, so it has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts concatenated as lower-case code points (`codes`), with 0 separating words and texts.

    Word `i` is `codes[starts[i]:ends[i]]`. Text `t` begins at `text_starts[t]` and contains the
    words from `first_words[t]` up to, but excluding, `first_words[t + 1]`.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray
    prefix_hashes: np.ndarray
    inverse_powers: np.ndarray

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each span of code points."""
        sums = self.prefix_hashes[ends] - self.prefix_hashes[starts]
        return sums * self.inverse_powers[starts]

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return mix64(self.hash_spans(self.starts, self.ends))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.first_words) - 1), np.diff(self.first_words)
        )

    def spelled(self, start: int, stop: int) -> list[str]:
        """Decode the words in the range [`start`, `stop`) to strings."""
        codes = self.codes[self.starts[start] : self.ends[stop - 1]]
        return codes.tobytes().decode("utf-32-le").replace("\0", " ").split()


class WordSplitter:
    """Splits texts into runs of Unicode letters, or of letters and digits if `digits` is set."""

    def __init__(self, digits: bool):
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = codes.view("<U1")
        is_word_char = (
            np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
        )
        self._folded = codes * is_word_char
        for code in np.flatnonzero(is_word_char & np.strings.isupper(characters)):
            self._folded[code] = ord(chr(code).lower()[0])
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def split(self, texts: Sequence[str]) -> TokenizedTexts:
        joined = " ".join(["", *texts, ""])
        codes = self._folded.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        if len(codes) > len(self._powers):
            self._powers = _powers(_HASH_BASE, len(codes) * 9 // 8)
            self._inverse_powers = _powers(
                pow(_HASH_BASE, -1, 1 << 64), len(self._powers)
            )
        prefix_hashes = np.zeros(len(codes) + 1, np.uint64)
        np.multiply(codes, self._powers[: len(codes)], out=prefix_hashes[1:])
        np.cumsum(prefix_hashes, out=prefix_hashes)
        first_words = np.searchsorted(starts, text_starts)
        return TokenizedTexts(
            codes,
            starts,
            ends,
            text_starts,
            first_words,
            prefix_hashes,
            self._inverse_powers,
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
