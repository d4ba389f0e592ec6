"""Binary shard format for the token ids of consecutive documents. All values are little-endian.

    header       48 bytes, see `Header`
    ids          concatenated token ids of all documents, 2 or 4 bytes each
    boundaries   each document's start offset plus the final end offset, Elias-Fano encoded
    doc ids      deltas from the first doc id, Elias-Fano encoded. Documents with no id come last.

A trainer can memory-map a shard and read any document, or all token ids as one array.
"""

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trailkeep.llm.batches import sizes_to_offsets
from trailkeep.llm.elias_fano import EliasFanoReader, encode_elias_fano

_MAGIC = b"TKSHARD1"
_HEADER_FORMAT = "<8s5q"
HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class Header(NamedTuple):
    """Shard header. `shard` numbers increase in document order but are not contiguous."""

    shard: int
    documents: int
    tokens: int
    id_bytes: int
    first_doc_id: int


def read_header(buffer: bytes | memoryview) -> Header:
    magic, *fields = struct.unpack_from(_HEADER_FORMAT, buffer)
    if magic != _MAGIC:
        raise ValueError("this is not a shard of token ids")
    return Header(*fields)


def pack_shard(
    shard_id: int, documents: Sequence[tuple[int | None, np.ndarray]]
) -> bytes:
    """Serialize (doc id, token ids) pairs as a shard. Doc ids must be ascending, nulls last."""
    doc_ids = np.array(
        [doc_id for doc_id, _ in documents if doc_id is not None], np.int64
    )
    token_ids = [ids for _, ids in documents]
    offsets = sizes_to_offsets([len(ids) for ids in token_ids])
    first_doc_id = documents[0][0] or 0
    header = Header(
        shard_id, len(documents), offsets[-1], token_ids[0].itemsize, first_doc_id
    )
    indexes = encode_elias_fano(offsets), encode_elias_fano(doc_ids - first_doc_id)
    return b"".join(
        (struct.pack(_HEADER_FORMAT, _MAGIC, *header), *token_ids, *indexes)
    )


class TokenShard:
    """Shard reader over a buffer, such as a memory map. `shard[i]` is document i's token ids."""

    def __init__(self, buffer: bytes | memoryview):
        self.header = header = read_header(buffer)
        self.ids = np.frombuffer(
            buffer, f"<u{header.id_bytes}", header.tokens, HEADER_BYTES
        )
        self._boundaries = EliasFanoReader(buffer, HEADER_BYTES + self.ids.nbytes)
        self._doc_ids = EliasFanoReader(buffer, self._boundaries.end)

    def __len__(self) -> int:
        return self.header.documents

    def __getitem__(self, place: int) -> np.ndarray:
        start, end = self.offsets(place, place + 1)
        return self.ids[start:end]

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the offsets in `ids` of documents [`start`, `stop`), plus the final end offset."""
        return self._boundaries.between(start, stop + 1).astype(np.int64)

    def doc_ids(self) -> list[int | None]:
        """Return the id of each document."""
        deltas = self._doc_ids.between(0, len(self._doc_ids)).astype(np.int64)
        non_null_ids = (deltas + self.header.first_doc_id).tolist()
        return non_null_ids + [None] * (len(self) - len(non_null_ids))
