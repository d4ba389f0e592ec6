"""Near-duplicate detection using SimHash fingerprints.

Documents share an edge if the Hamming distance between their fingerprints is at most
`max_distance`, and each connected component forms a group. Exact duplicates are collapsed before
the search, so they add no search cost. Only `doc_id` and `text` are read; the names of other
columns don't matter.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trailkeep.llm.batches import map_texts
from trailkeep.llm.documents import join_documents, identity
from trailkeep.llm.gray_index import find_near_duplicate_edges
from trailkeep.operators.graph import find_connected_components
from trailkeep.operators.joins import join_by_key
from trailkeep.session import materialize

_HASH_SEED = 42
_SLICE_BYTES = 1 << 22


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Only A-Z is lowercased, and words are split on ASCII whitespace. Text with fewer than
    `shingle_words` words forms a single shingle. Null text or text with no words returns zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(text, lambda: fingerprint_batch, "long", _SLICE_BYTES)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 32_768,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Duplicate rows are preserved. Texts with no words are matched like any other. Rows with a null
    id are also matched, but don't contribute a `component_id`. `block_size` limits how many
    fingerprints a task indexes at once and does not affect the result.
    """
    members = _assign_groups(
        docs, F.col("doc_id"), shingle_words, max_distance, block_size
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_by_key(members, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 32_768,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each group, preserving all columns.

    Ties between rows with the same id are broken deterministically by content.
    """
    members = _assign_groups(docs, identity(), shingle_words, max_distance, block_size)
    min_identity = F.min(F.struct(F.col("identity.doc_id").isNull(), "identity"))[
        "identity"
    ]
    representatives = members.groupBy("group").agg(min_identity.alias("identity"))
    return join_documents(representatives, docs, identity()).select("row.*")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _assign_groups(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's key, `fingerprint` and `group` (its component's smallest fingerprint)."""
    fingerprints = materialize(
        docs.select(key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    edges = materialize(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, block_size)
    )
    components = materialize(
        find_connected_components(edges).toDF("fingerprint", "group")
    )
    members = join_by_key(fingerprints, components, ["fingerprint"], "left")
    return members.withColumn("group", F.coalesce("group", "fingerprint"))
