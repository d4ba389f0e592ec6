"""Tests for token ids and byte offsets against the SentencePiece library."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from trailkeep.llm.jobs import PIECE_MODEL, tokenizer_file
from trailkeep.llm.pieces import decode_pieces, encode_pieces
from trailkeep.session import create_local_dataframe

# Only the tests need protobuf, to modify models and read SentencePiece's reference byte offsets.
formats = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")


def set_normalization_rules(model, rule_name):
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    charsmap = formats.NormalizerSpec.FromString(spec).precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = charsmap


def unchanged(model):
    """Leave the public model unmodified. It has no normalization character map."""


def folding_and_squeezing(model):
    set_normalization_rules(model, "nmt_nfkc_cf")
    model.normalizer_spec.remove_extra_whitespaces = True


def protected_symbol_and_no_prefix(model):
    set_normalization_rules(model, "nfkc")
    model.normalizer_spec.add_dummy_prefix = False
    model.pieces.add(piece="Ａ①", type=formats.ModelProto.SentencePiece.USER_DEFINED)


def unknown_pieces_and_suffix(model):
    model.trainer_spec.byte_fallback = False
    model.trainer_spec.treat_whitespace_as_suffix = True
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]


@pytest.mark.parametrize(
    "vary",
    [
        unchanged,
        folding_and_squeezing,
        protected_symbol_and_no_prefix,
        unknown_pieces_and_suffix,
    ],
)
def test_ids_offsets_and_decoding_match_sentencepiece(spark, tmp_path, vary):
    model = formats.ModelProto.FromString(
        Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    )
    vary(model)
    model_path = tmp_path / "varied.model"
    model_path.write_bytes(model.SerializeToString())
    rng = random.Random(1)
    fragments = [
        *"    \n\t▁eA1é中😀𠮷ﬁ㍿Ａ①¨ｶﾞ\xa0\u3000\u200b\x01\u0301\u0323",
        "the",
        "Ａ①",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 20_000, "cc")]
    encoded = encode_pieces("text", str(model_path), with_decoded=True)
    rows = documents(spark, enumerate(texts)).select(encoded).collect()

    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    for text, ((ids, offsets, decoded),) in zip(texts, rows, strict=True):
        expected = tokenizer.encode_as_proto(text or "").pieces
        actual = list(zip(ids, offsets[:-1], offsets[1:], strict=True))
        assert actual == [
            (piece.id, piece.begin, piece.end) for piece in expected
        ], repr(text)
        assert decoded == tokenizer.decode(ids)


def test_encode_decode_round_trip(spark):
    model_path = tokenizer_file(PIECE_MODEL)
    round_trip = decode_pieces(encode_pieces("text", model_path)["ids"], model_path)
    actual = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(round_trip).collect()
    assert actual == [(text or "",) for text in EDGE_CASE_TEXTS]


def test_null_ids_decode_to_empty_string(spark):
    ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([None],)], "ids array<long>"
    ).coalesce(1)
    assert (
        ids_df.select(decode_pieces("ids", tokenizer_file(PIECE_MODEL))).collect()
        == [("",)] * 3
    )
