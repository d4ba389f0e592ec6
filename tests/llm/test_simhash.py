"""Tests for SimHash grouping and the Gray-order index against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    with_extra_columns,
)
from tests.support import row_counts, final_plan
from trailkeep.llm.gray_index import find_near_duplicate_edges
from trailkeep.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from trailkeep.session import create_local_dataframe

CONFLICTING_COLUMNS = "fingerprint component_id group identity row repeat"


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64).tolist()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_near_duplicate_groups(fingerprints, max_distance):
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return reference_components(
        fingerprints, [(fingerprints[i], fingerprints[j]) for i, j in pairs]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "TWO words", "éà", "ÉÀ", generate_text(rng, 20_000)]
    for _ in range(6):
        words = split_words(generate_text(rng, 600))
        for _ in range(6):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(len(words))] = "changed"
    rng.shuffle(texts)
    doc_rows = list(enumerate(texts, -5))
    return [
        *doc_rows,
        *doc_rows[:9],
        (None, texts[20]),
        (None, "alone"),
        (3, "same id"),
    ]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 32_768), (3, 40), (6, 300)]
)
def test_edge_components_match_brute_force(spark, max_distance, block_size):
    rng = random.Random(2)
    values = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            values.add(value)
    cluster_center = rng.getrandbits(64)
    values |= {
        cluster_center ^ sum(1 << b for b in rng.sample(range(24), 3))
        for _ in range(300)
    }
    values = to_signed_int64(sorted(values))
    fingerprints_df = create_local_dataframe(spark, zip(values), "fingerprint long")
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, block_size
    ).collect()
    assert reference_components(values, edges) == reference_near_duplicate_groups(
        values, max_distance
    )
    if block_size > len(values):
        assert len(edges) < 10 * len(values)


def test_groups_match_brute_force(spark, rows):
    fingerprints = to_signed_int64([reference_fingerprint(text) for _, text in rows])
    groups = reference_near_duplicate_groups(fingerprints, 3)
    assert max(map(len, groups.values())) > 2
    members = list(zip((doc_id for doc_id, _ in rows), fingerprints, strict=True))

    def get_min_doc_id(fp):
        ids = [
            doc_id
            for doc_id, other_fp in members
            if other_fp in groups[fp] and doc_id is not None
        ]
        return min(ids, default=None)

    groups_df = find_near_duplicate_groups(
        with_extra_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    )
    assert row_counts(groups_df) == Counter(
        (doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in members
    )


def test_deduplication_keeps_one_full_row_per_group(spark, rows, as_if_large):
    fingerprints = to_signed_int64([reference_fingerprint(text) for _, text in rows])
    groups = reference_near_duplicate_groups(fingerprints, 3)
    first_row_by_group = {}
    sorted_indices = sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0)
    )
    for i in sorted_indices:
        first_row_by_group.setdefault(groups[fingerprints[i]], rows[i])
    docs_df = with_extra_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        first_row_by_group.values()
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*identity", final_plan(deduplicated_df)
            )
        )
        == 2
    )
