"""SentencePiece tokenisation with byte offsets into the original text.

The text is normalised here to record the source offset of each output byte. The library only
handles segmentation, and piece boundaries are mapped back through that alignment. The offsets let
callers map text spans, such as PII, to token ids.

The model file is read on the driver and shipped to the executors. No shuffle is required.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trailkeep.llm.batches import TextFunction, WordEncoder, sizes_to_offsets, map_texts
from trailkeep.llm.normalizer import SPACE_MARK
from trailkeep.llm.piece_model import PieceModel, parse_model

_SLICE_BYTES = 3 << 20


def encode_pieces(
    text: Column | str, model_file: str, with_decoded: bool = False
) -> Column:
    """Encode text as `ids` and `offsets`. The ids match the library's output without BOS or EOS.

    Piece i covers the UTF-8 byte range `[offsets[i], offsets[i + 1])`. If a character produces
    several pieces, the last covers its bytes and the others get empty ranges. Null text is treated
    as empty and yields no ids. `with_decoded` also decodes the ids into `decoded` in the same pass.
    """
    model = parse_model(Path(model_file).read_bytes())
    fields = "ids: array<int>, offsets: array<int>" + (
        ", decoded: string" if with_decoded else ""
    )

    def build_encode_fn() -> TextFunction:
        segmenter = SentencePieceProcessor(model_proto=model.segmenter)
        decoder = (
            SentencePieceProcessor(model_proto=model.original) if with_decoded else None
        )
        encoder = WordEncoder(
            _word_starts if model.keeps_words_apart else lambda _: np.empty(0, int),
            partial(segmenter.encode, num_threads=1),
        )
        return partial(_encode, model, segmenter, encoder, decoder)

    return map_texts(text, build_encode_fn, f"struct<{fields}>", _SLICE_BYTES)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids. Null ids are skipped, and a null array gives an empty string.

    An id outside the model's vocabulary fails the job.
    """
    model_proto = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model_proto)
        for batch in batches:
            yield _decode(decoder, batch)

    return decode(F.coalesce(F.array_compact(ids), F.array()).cast("array<int>"))


def _encode(
    model: PieceModel,
    segmenter: SentencePieceProcessor,
    encoder: WordEncoder,
    decoder: SentencePieceProcessor | None,
    texts: pa.Array,
) -> pa.StructArray:
    aligned = map(model.normalizer.normalize, texts.cast(pa.binary()).to_pylist())
    normalized, alignments = zip(*aligned, strict=True)
    ids = encoder(normalized)
    offsets = [
        alignment[
            sizes_to_offsets(
                _piece_sizes(model, segmenter, text, row.values.to_numpy())
            )
        ]
        for text, alignment, row in zip(normalized, alignments, ids, strict=True)
    ]
    fields = {"ids": ids, "offsets": pa.array(offsets, pa.list_(pa.int32()))}
    if decoder is not None:
        fields["decoded"] = _decode(decoder, ids)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _decode(decoder: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [decoder.decode(row.values.to_numpy().tolist()) for row in ids], pa.string()
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of space marks."""
    first, second, third = SPACE_MARK
    offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return offsets[np.diff(offsets, prepend=0) != len(SPACE_MARK)]


def _piece_sizes(
    model: PieceModel, segmenter: SentencePieceProcessor, text: bytes, ids: np.ndarray
) -> np.ndarray | list[int]:
    """Return each piece's normalised byte length. UNK lengths vary, so they require re-encoding."""
    if segmenter.unk_id() not in ids:
        return model.piece_bytes[ids]
    return [
        len(piece.encode()) for piece in segmenter.encode(text.decode(), out_type=str)
    ]
