"""Helpers for processing Arrow batches of texts within a task, using bounded memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trailkeep.llm.columns import sanitize_text

# Maps an array of texts to a result array of the same length.
TextFunction = Callable[[pa.Array], pa.Array]

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Tokenizer libraries use on the order of 100 bytes of memory per input byte in a call.
_BYTES_PER_ENCODER_CALL = 1 << 16
_MAX_CACHE_BYTES = 4 << 20


def map_texts(
    text: Column | str,
    func_factory: Callable[[], TextFunction],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply a function, built once per task by `func_factory`, to whole texts.

    Nulls are treated as empty strings. Each call gets about `slice_bytes`, or a single longer text.
    """

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for chunk in text_slices(texts, slice_bytes):
                yield func(texts[chunk])

    return apply(sanitize_text(text))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`, or of a single larger item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of texts totalling at most `max_bytes`, or of one longer text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class WordEncoder:
    """Encodes UTF-8 texts as token ids, passing each distinct word to `encode` only once.

    `find_splits` returns the byte offsets at which a text can be split without changing its ids.
    The first few megabytes of words, which include the frequent ones, are cached across calls.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], list[list[int]]],
    ):
        self._find_cuts = find_splits
        self._encode = encode
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            self._find_cuts(np.frombuffer(data, np.uint8))
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(distinct_words, self._known_words)
        is_cache_miss = cache_indices.is_null()
        new_words = distinct_words.filter(is_cache_miss)
        encoded = [
            pa.array(self._encode(new_words[chunk].to_pylist()), TOKEN_IDS_TYPE)
            for chunk in text_slices(new_words, _BYTES_PER_ENCODER_CALL)
        ]
        ids = pa.concat_arrays([self._known_ids, *encoded])
        new_indices = np.arange(len(self._known_ids), len(ids), dtype=np.int32)
        if self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(pc.replace_with_mask(cache_indices, is_cache_miss, new_indices))
