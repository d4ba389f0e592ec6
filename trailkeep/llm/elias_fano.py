"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each.

The low bits of each value are bit-packed. The high bits are unary-coded: value i sets bit
`high + i` of a bit vector. A select query (finding the i-th set bit) recovers the high bits. The
position of every 256th set bit is sampled so that select can start scanning nearby.

    count: uint32, low bits per value: uint32, bit vector size in bytes: uint32
    samples: uint32 each | bit vector | low bits          all little-endian, LSB first
"""

import struct

import numpy as np

_HEADER_FORMAT = "<III"
_SAMPLE_STEP = 256


def encode_elias_fano(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values, count = values.astype("<u8"), len(values)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the numbers must not decrease")
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    set_bit_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
    bit_vector = np.zeros(set_bit_positions[-1] + 1 if count else 0, bool)
    bit_vector[set_bit_positions] = True
    high = np.packbits(bit_vector, bitorder="little")
    bits = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )
    low = np.packbits(bits[:, :low_bits], bitorder="little")
    header = struct.pack(_HEADER_FORMAT, count, low_bits, len(high))
    return b"".join(
        (header, set_bit_positions[::_SAMPLE_STEP].astype("<u4"), high, low)
    )


class EliasFanoReader:
    """Zero-copy reader for a sequence at `offset` in a buffer. `end` is its ending byte offset."""

    def __init__(self, buffer: bytes | memoryview, offset: int = 0):
        self._count, self._low_bits, high_bytes = struct.unpack_from(
            _HEADER_FORMAT, buffer, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        self._samples = np.frombuffer(
            buffer, "<u4", -(-self._count // _SAMPLE_STEP), offset
        )
        offset += self._samples.nbytes
        self._high = np.frombuffer(buffer, np.uint8, high_bytes, offset)
        offset += high_bytes
        self._low = np.frombuffer(
            buffer, np.uint8, -(-self._count * self._low_bits // 8), offset
        )
        self.end = offset + len(self._low)

    def __len__(self) -> int:
        return self._count

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices [start, stop), in time proportional to the range length."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start} to {stop} is not among {self._count} numbers")
        if start == stop:
            return np.empty(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bits(self._low, start * self._low_bits, stop * self._low_bits)
        bit_weights = np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64)
        return (
            high << self._low_bits
            | bits.reshape(stop - start, self._low_bits) @ bit_weights
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits with ranks [start, stop), scanning between the enclosing samples."""
        sample, skipped = divmod(start, _SAMPLE_STEP)
        next_sample = -(-stop // _SAMPLE_STEP)
        begin = int(self._samples[sample])
        end = 8 * len(self._high)
        if next_sample < len(self._samples):
            end = int(self._samples[next_sample])
        return (
            begin
            + np.flatnonzero(_unpack_bits(self._high, begin, end))[skipped:][
                : stop - start
            ]
        )


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")
    return unpacked[begin % 8 :][: end - begin]
