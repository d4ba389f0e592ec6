"""Round-trip tests for token shards, using the tokenizers library as the reference."""

import mmap
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from trailkeep.llm.batches import WordEncoder
from trailkeep.llm.byte_pairs import Encoder, keeps_words_apart
from trailkeep.llm.elias_fano import EliasFanoReader, encode_elias_fano
from trailkeep.llm.jobs import BYTE_TOKENIZER, tokenizer_file
from trailkeep.llm.token_shard import TokenShard
from trailkeep.llm.token_store import TokenStore


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 256, 257, 3000])
@pytest.mark.parametrize("limit", [1, 100, 10**6, 2**64])
def test_elias_fano_round_trips_any_range_with_near_optimal_size(count, limit):
    rng = random.Random(count)
    values = sorted(rng.randrange(limit) for _ in range(count))
    encoded = encode_elias_fano(np.array(values, np.uint64))
    reader = EliasFanoReader(b"pad" + encoded + b"more", 3)
    assert (len(reader), reader.end) == (count, 3 + len(encoded))
    assert 8 * len(encoded) <= 160 + count * (
        2.2 + np.log2(max(limit / max(count, 1), 1))
    )
    spans = [sorted(rng.choices(range(count + 1), k=2)) for _ in range(30)]
    for start, stop in [(0, count), *spans]:
        assert reader.between(start, stop).tolist() == values[start:stop]
    with pytest.raises(IndexError):
        reader.between(0, count + 1)


def test_elias_fano_rejects_decreasing_values():
    with pytest.raises(ValueError, match="decrease"):
        encode_elias_fano(np.array([2, 1]))


def test_per_word_encoding_matches_reference_tokenizer():
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r.,.'!1éßÿ×ωя中😀\x85\xa0\xad\u2003\u3000\x1f",
        "the",
        "s",
        "ll",
        "Word",
    ]
    fragments += ["<|endoftext|>", "\N{COMBINING ACUTE ACCENT}", *'"$-?@[{`_÷ķȿѿZ']
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    tokenizer_json = Path(tokenizer_file(BYTE_TOKENIZER)).read_text("utf-8")
    assert keeps_words_apart(tokenizer_json)
    encoder = Encoder(tokenizer_json, by_words=True)
    for batch in (texts[::3], texts, [""], ["a"], ["a."], ["a. "]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference_token_ids(
            BYTE_TOKENIZER, batch
        )


def test_words_are_cached_across_calls_unless_oversized():
    encoded_lengths = []

    def encode_as_lengths(words):
        encoded_lengths.extend(map(len, words))
        return [[len(word)] for word in words]

    encoder = WordEncoder(
        lambda data: np.flatnonzero(data == ord(" ")), encode_as_lengths
    )
    oversized_length = 5_000_000
    assert encoder([b" a bb a", b""]).to_pylist() == [[2, 3, 2], []]
    for _ in range(2):
        assert encoder([b"x" * oversized_length + b" bb"]).to_pylist() == [
            [oversized_length, 3]
        ]
        assert encoder([b" ccc a", b" bb"]).to_pylist() == [[4, 2], [3]]
    assert encoded_lengths == [2, 3, oversized_length, 4, oversized_length]


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_TOKENIZER, 2), ("word_bpe_49k.json", 70_000)]
)
def test_documents_round_trip_in_doc_id_order(
    spark, tmp_path, as_if_large, name, end_id
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, n % 9, "cc") for n in range(900)),
    ]
    rows = list(zip(rng.sample(range(-(10**9), 10**9), len(texts)), texts, strict=True))
    rows += [
        *rows[-1:] * 400,
        (None, "no id"),
        (None, "none"),
        (-(2**63), "a"),
        (2**63 - 1, "z"),
    ]
    store = TokenStore(spark, str(tmp_path))
    docs_df = with_extra_columns(
        documents(spark, rows), "shard origin text_hash ids start"
    )
    store.write(docs_df, tokenizer_file(name), end_id, shard_tokens=1500)

    stored_rows = sorted(
        store.with_start(store.documents()).collect(), key=lambda row: row.start
    )
    encoded = zip(
        rows, reference_token_ids(name, [text for _, text in rows]), strict=True
    )
    expected = Counter((doc_id, *ids, end_id) for (doc_id, _), ids in encoded)
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]

    shards = store.manifest().sort("shard").collect()
    assert all(shard.tokens <= 1500 or shard.documents == 1 for shard in shards)
    with open(tmp_path / "shards" / shards[0].file, "rb") as file:
        first_shard = TokenShard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    assert [ids.tolist() for ids in first_shard] == [
        row.ids for row in stored_rows[: len(first_shard)]
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(docs_df, tokenizer_file(name), end_id)
