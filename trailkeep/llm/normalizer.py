"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trailkeep.llm.batches import sizes_to_offsets, expand_ranges

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A model's precompiled replacement rules. Symbols in `protected_symbols` are left unchanged.

    The blob contains the byte length of a double-array trie, the trie itself, and the
    null-terminated replacement strings. Each trie leaf stores the offset of its replacement.
    """

    def __init__(self, blob: bytes, protected_symbols: Sequence[bytes]):
        trie_bytes = int.from_bytes(blob[:4], "little")
        self._units = np.frombuffer(blob, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._jumps = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._replacements = np.frombuffer(blob, np.uint8, offset=4 + trie_bytes)
        self._zeros = np.flatnonzero(self._replacements == 0)
        pattern = b"|".join(
            map(re.escape, sorted(protected_symbols, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%b))" % pattern) if protected_symbols else None
        )

    def rewrite(
        self, text: bytes, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the rules by longest-prefix match, copying unmatched characters unchanged.

        `starts` holds the byte offset of each character. Returns the rewritten bytes, plus the
        source offset and output size in bytes of each replace or copy step.
        """
        data = np.frombuffer(text, np.uint8)
        char_widths = np.diff(starts, append=len(data))
        match_lengths, leaf_values = self._longest_matches(data, starts)
        replacement_sizes = (
            self._zeros[np.searchsorted(self._zeros, leaf_values)] - leaf_values
        )
        ends = starts + np.where(match_lengths > 0, match_lengths, char_widths)
        sizes = np.where(match_lengths > 0, replacement_sizes, char_widths)
        offsets = np.where(match_lengths > 0, len(data) + leaf_values, starts)
        for symbol in self._protected.finditer(text) if self._protected else ():
            i = np.searchsorted(starts, symbol.start())
            (offsets[i], ends[i]), sizes[i] = symbol.span(1), len(symbol[1])
        keep = np.ones(len(starts), bool)
        for i in np.flatnonzero(ends > starts + char_widths):
            if keep[i]:
                keep[i + 1 : np.searchsorted(starts, ends[i])] = False
        buffer = np.concatenate((data, self._replacements))
        return (
            buffer[expand_ranges(offsets[keep], sizes[keep])],
            starts[keep],
            sizes[keep],
        )

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the length and leaf value of the longest match at each start (vectorised)."""
        lengths = np.zeros_like(starts)
        leaf_values = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(active):
            positions = starts[active] + depth
            labels = data.take(positions, mode="clip")
            nodes ^= labels
            is_match = (positions < len(data)) & (
                self._units[nodes] & 0x800000FF == labels
            )
            active = active[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            has_leaf = self._units[nodes] & 0x100 != 0
            nodes ^= self._jumps[nodes]
            lengths[active[has_leaf]] = depth
            leaf_values[active[has_leaf]] = self._units[nodes[has_leaf]] & 0x7FFFFFFF
        return lengths, leaf_values


@dataclass(frozen=True)
class Normalizer:
    """A model's optional character map and its whitespace rules."""

    character_map: CharacterMap | None
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    marks_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 and each byte's offset in `text`, plus the end offset."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        if self.character_map:
            data, starts, sizes = self.character_map.rewrite(text, starts)
        else:
            sizes = np.diff(starts, append=len(data))
        alignment = starts.astype(np.int32).repeat(sizes)
        if self.squeezes_spaces:
            first_bytes = np.append(data, 0)[sizes_to_offsets(sizes)[:-1]]
            starts = starts[(sizes != 1) | (first_bytes != _SPACE)]
            data, alignment = _collapse_spaces(data, alignment)
        if not len(starts):
            return b"", np.zeros(1, np.int32)
        return self._with_spaces(data, alignment, begin=starts[0], end=len(text))

    def _with_spaces(
        self, data: np.ndarray, alignment: np.ndarray, begin: int, end: int
    ) -> tuple[bytes, np.ndarray]:
        """Escape spaces, strip trailing ones if collapsing is enabled, and add the dummy space."""
        space = SPACE_MARK if self.marks_spaces else b" "
        prefix = space if self.adds_space and not self.space_is_suffix else b""
        suffix = space if self.adds_space and self.space_is_suffix else b""
        result = prefix + data.tobytes().replace(b" ", space)
        alignment = alignment.repeat((data == _SPACE) * (len(space) - 1) + 1)
        alignment = np.concatenate((np.full(len(prefix), begin, np.int32), alignment))
        length = len(result)
        while self.squeezes_spaces and result.endswith(space, 0, length):
            length -= len(space)
            end = alignment[length]
        end_offsets = np.full(len(suffix) + 1, end, np.int32)
        return result[:length] + suffix, np.concatenate(
            (alignment[:length], end_offsets)
        )


def _collapse_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove leading spaces and spaces that extend a run started by an earlier rewrite step."""
    spaces = np.flatnonzero(data == _SPACE)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(spaces, prepend=-2) > 1, spaces, 0)
    )
    redundant = spaces[(run_starts == 0) | (alignment[run_starts] != alignment[spaces])]
    return np.delete(data, redundant), np.delete(alignment, redundant)
