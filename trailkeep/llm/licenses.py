"""Detect license notices anywhere in a text.

A notice is a tiny part of its document, so whole-document similarity does not work. Instead, texts
are split into sliding windows with 50% overlap, sized to fit the templates. MinHash LSH retrieves
candidate templates for each window, and each is verified by exact containment: the fraction of its
shingles found in the window. The templates are shipped with the tasks, so no shuffle is needed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trailkeep.llm.batches import TextFunction, map_texts, expand_ranges
from trailkeep.llm.license_texts import TEMPLATES, Template
from trailkeep.llm.words import TokenizedTexts, WordSplitter, mix64

_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_SLICE_BYTES = 1 << 20
_SHINGLE_HASH_MULTIPLIER = 0xD1342543DE82EF95

# A notice still fits in one window if inserted words extend it to this multiple of its length.
_MAX_SPAN_RATIO = 1.25

# Number of leading hash bits used to prefilter shingles.
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and LSH parameters for license detection.

    A window matches a template if it contains at least `min_containment` of the template's
    shingles. LSH misses such a match with a probability of at most `miss_probability`.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_probability: float = 1e-6
    rows_per_band: int = 2

    def bands(self, template_shingles: int, window_shingles: int) -> int:
        """Return the fewest bands meeting `miss_probability` at worst-case Jaccard similarity."""
        min_overlap = self.min_containment * template_shingles
        similarity = min_overlap / (window_shingles + template_shingles - min_overlap)
        log_band_miss_prob = math.log1p(-(similarity**self.rows_per_band))
        return math.ceil(math.log(self.miss_probability) / log_band_miss_prob)


def find_license_matches(
    text: Column | str,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings | None = None,
) -> Column:
    """Return the license notices in a text, ordered by position.

    Each match has a `license`, a `containment`, and `start` and `end` offsets in code points.
    Matching ignores case, punctuation and line breaks. A template shorter than one shingle must
    match in full. Overlapping matches are resolved by highest containment, then longest template,
    then license name. Null or empty text returns an empty array.
    """
    band_indexes = _build_band_indexes(templates, settings or ScanSettings())
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def make_scanner() -> TextFunction:
        splitter = WordSplitter(digits=True)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        for band_index in band_indexes:
            prefilter[band_index.known_hashes >> (64 - _PREFILTER_BITS)] = True

        def scan(texts: pa.Array) -> pa.Array:
            return pa.array(
                _scan(splitter.split(texts.to_pylist()), band_indexes, prefilter),
                result_type,
            )

        return scan

    return map_texts(text, make_scanner, _MATCHES_SCHEMA, _SLICE_BYTES)


class _ShingledTemplate(NamedTuple):
    """A template's shingles, as word tuples and as hashes."""

    license: str
    shingles: frozenset[tuple[str, ...]]
    hashes: np.ndarray


class _Match(NamedTuple):
    """A verified match of a template with `size` shingles over the word range [`first`, `stop`)."""

    license: str
    containment: float
    size: int
    first: int
    stop: int


class _BandIndex:
    """An LSH band index of templates with the same shingle `length` and window size.

    Windows start every `stride` shingles and span `2 * stride` shingles.
    """

    def __init__(
        self,
        length: int,
        stride: int,
        entries: list[_ShingledTemplate],
        settings: ScanSettings,
    ):
        self.length = length
        self.stride = stride
        self.entries = entries
        self.settings = settings
        self.known_hashes = np.unique(
            np.concatenate([entry.hashes for entry in entries])
        )
        num_bands = settings.bands(
            min(len(entry.shingles) for entry in entries), 2 * stride
        )
        self._seeds = mix64(
            np.arange(1, num_bands * settings.rows_per_band + 1, dtype=np.uint64)
        )
        keys = np.concatenate([self._band_keys(entry.hashes) for entry in entries])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // num_bands

    def windows(
        self, words: TokenizedTexts, positions: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return the windows covering the shingle positions as (text index, start word, stop word)."""
        text_indices = np.searchsorted(words.first_words, positions, "right") - 1
        text_starts = words.first_words[text_indices]
        text_stops = words.first_words[text_indices + 1]
        aligned_starts = positions - (positions - text_starts) % self.stride
        windows = set()
        for starts in (
            np.maximum(aligned_starts - self.stride, text_starts),
            aligned_starts,
        ):
            stops = np.minimum(starts + 2 * self.stride + self.length - 1, text_stops)
            valid_windows = np.column_stack((text_indices, starts, stops))[
                stops - starts >= self.length
            ]
            windows.update(map(tuple, valid_windows.tolist()))
        return windows

    def matches(
        self, words: TokenizedTexts, hashes: np.ndarray, start: int, stop: int
    ) -> Iterator[_Match]:
        """Yield a match for each of a window's LSH candidates that meets `min_containment`."""
        keys = self._band_keys(hashes[start : stop - self.length + 1])
        low = np.searchsorted(self._keys, keys)
        high = np.searchsorted(self._keys, keys, "right")
        candidate_indices = np.unique(self._owners[expand_ranges(low, high - low)])
        shingle_positions = _first_shingle_positions(
            words.spelled(start, stop), self.length
        )
        for entry in (self.entries[i] for i in candidate_indices):
            positions = [
                shingle_positions[shingle]
                for shingle in shingle_positions.keys() & entry.shingles
            ]
            containment = len(positions) / len(entry.shingles)
            if containment >= self.settings.min_containment:
                span = start + min(positions), start + max(positions) + self.length
                yield _Match(entry.license, containment, len(entry.shingles), *span)

    def _band_keys(self, hashes: np.ndarray) -> np.ndarray:
        signature = mix64(hashes[:, None] ^ self._seeds).min(axis=0)
        return mix64(signature).reshape(-1, self.settings.rows_per_band).sum(axis=1)


def _build_band_indexes(
    templates: Sequence[Template], settings: ScanSettings
) -> list[_BandIndex]:
    splitter = WordSplitter(digits=True)
    groups = defaultdict(list)
    for template in templates:
        words = splitter.split([template.text])
        if not len(words.starts):
            raise ValueError(f"a template of {template.license} has no words")
        length = min(settings.shingle_words, len(words.starts))
        shingles = frozenset(
            _first_shingle_positions(words.spelled(0, len(words.starts)), length)
        )
        hashes = _shingle_hashes(words.hashes(), length)
        stride = 1 << math.ceil(math.log2(len(hashes) * _MAX_SPAN_RATIO))
        groups[length, stride].append(
            _ShingledTemplate(template.license, shingles, hashes)
        )
    return [_BandIndex(*sizes, entries, settings) for sizes, entries in groups.items()]


def _first_shingle_positions(
    words: list[str], length: int
) -> dict[tuple[str, ...], int]:
    """Map each shingle to the position of its first occurrence."""
    return {
        tuple(words[i : i + length]): i
        for i in reversed(range(len(words) - length + 1))
    }


def _shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = word_hashes
    for shift in range(1, length):
        hashes = hashes[:-1] * np.uint64(_SHINGLE_HASH_MULTIPLIER) + word_hashes[shift:]
    return hashes


def _scan(
    words: TokenizedTexts, band_indexes: list[_BandIndex], prefilter: np.ndarray
) -> list[list[tuple]]:
    """Return the license matches for each text.

    A window that shares no shingle with an index cannot share a band, so its signature is skipped.
    """
    word_hashes = words.hashes()
    matches_by_text = defaultdict(list)
    for length in {index.length for index in band_indexes}:
        hashes = _shingle_hashes(word_hashes, length)
        prefilter_hits = np.flatnonzero(
            prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        for band_index in (index for index in band_indexes if index.length == length):
            positions = prefilter_hits[
                np.isin(hashes[prefilter_hits], band_index.known_hashes)
            ]
            for text_index, start, stop in band_index.windows(words, positions):
                matches_by_text[text_index].extend(
                    band_index.matches(words, hashes, start, stop)
                )
    return [
        (
            _winners(words, text_index, matches_by_text[text_index])
            if text_index in matches_by_text
            else []
        )
        for text_index in range(len(words.first_words) - 1)
    ]


def _winners(
    words: TokenizedTexts, text_index: int, matches: list[_Match]
) -> list[tuple]:
    """Drop matches mostly covered by higher-ranked ones and return the rest with code point spans."""
    word_offset = words.first_words[text_index]
    char_offset = words.text_starts[text_index]
    covered = np.zeros(words.first_words[text_index + 1] - word_offset, bool)
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.containment, -m.size, m.stop - m.first, m)
    ):
        span_covered = covered[match.first - word_offset : match.stop - word_offset]
        if span_covered.mean() <= 0.5:
            span_covered[:] = True
            span = (
                words.starts[match.first] - char_offset,
                words.ends[match.stop - 1] - char_offset,
            )
            selected.append((match.license, match.containment, *span))
    return sorted(selected, key=lambda m: m[2:])
