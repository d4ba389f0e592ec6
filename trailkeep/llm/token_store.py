"""Storage for a corpus as binary shards of token ids, sorted by document id.

    <folder>/shards/part-*    files in the `token_shard` format
    <folder>/manifest/        Parquet: each shard's file name, header and global token offset

All I/O goes through Spark, so any file system works and task retries leave no duplicate output.
Shards use Spark's text writer because it writes bytes unchanged. It names them `*.txt` and appends
a line feed to each, which readers ignore. The store is complete once the manifest exists.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.llm.batches import bounded_slices, text_slices
from trailkeep.llm.byte_pairs import Encoder, keeps_words_apart
from trailkeep.llm.columns import sanitize_text
from trailkeep.llm.token_shard import (
    HEADER_BYTES,
    Header,
    TokenShard,
    pack_shard,
    read_header,
)
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.session import materialize

_CHUNK_BYTES = 2 << 20
_TOKENS_PER_READ = 1 << 19


class TokenStore:
    """Reads and writes the token shards and manifest in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        shard_tokens: int = 1 << 24,
    ) -> None:
        """Tokenize each `text` with a `tokenizers` library file, append `eos_id` and write shards.

        The folder must not already contain a store. Every row is written, including duplicates.
        Null text is treated as empty, null doc ids sort last, and ties on `doc_id` are broken by
        text hash. Documents are never split, so a shard has at most `shard_tokens` tokens unless a
        single document exceeds that. Other columns are ignored.
        """
        # The input partition id only serves to spread heavily duplicated rows across tasks.
        sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
        sorted_docs = (
            docs.select(
                F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
            )
            .withColumns(
                {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        make_encoder = partial(
            Encoder, tokenizer_json, keeps_words_apart(tokenizer_json)
        )
        fits_uint16 = max(make_encoder().greatest_id(), eos_id) < 1 << 16
        eos = np.array([eos_id], "<u2" if fits_uint16 else "<u4")

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _pack_shards(
                _encode_documents(batches, make_encoder(), eos), shard_tokens
            )

        shards = sorted_docs.mapInArrow(build_shards, "shard binary").select(
            F.col("shard").cast("string")
        )
        shards.write.option("maxRecordsPerFile", 1).text(
            f"{self.folder}/shards", "none"
        )
        self._write_manifest()

    def manifest(self) -> DataFrame:
        """Return each shard's `file`, header fields and global token offset (`start`)."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `shard`, `offset` in that shard, `n_tokens` and `ids`.

        `ids` is an array or, if `packed`, the bytes of little-endian unsigned 32-bit integers.
        """
        columns = "doc_id long, shard long, offset long, n_tokens long"
        schema = f"{columns}, ids {'binary' if packed else 'array<int>'}"
        return (
            self._files()
            .select("content")
            .mapInArrow(partial(_unpack_shards, packed=packed), schema)
        )

    def with_start(self, documents: DataFrame) -> DataFrame:
        """Add each document's global token offset as `start`. This joins, so drop `ids` first."""
        shard_offsets = self.manifest().select("shard", "start")
        joined = join_by_key(documents.drop("start"), shard_offsets, ["shard"])
        return joined.withColumn("start", F.col("start") + F.col("offset"))

    def _files(self) -> DataFrame:
        files = self.spark.read.format("binaryFile").load(f"{self.folder}/shards")
        return files.filter("length > 0")

    def _write_manifest(self) -> None:
        raw_headers = self._files().select(
            F.substring_index("path", "/", -1).alias("file"),
            F.substring("content", 1, HEADER_BYTES).alias("head"),
        )
        schema = ", ".join(
            ["file string", *(f"{name} long" for name in Header._fields)]
        )
        headers = materialize(raw_headers.mapInArrow(_read_shard_headers, schema))
        cumulative = with_running_aggregates(
            headers, [], ["shard"], start=RunningAggregate(F.sum, F.col("tokens"))
        )
        manifest = cumulative.withColumn("start", F.col("start") - F.col("tokens"))
        manifest.hint("rebalance").write.parquet(f"{self.folder}/manifest")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos: np.ndarray
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield (doc id, token ids) pairs, with the tokens cast to `eos.dtype` and `eos` appended."""
    for batch in batches:
        for chunk in text_slices(batch["text"], _CHUNK_BYTES):
            doc_ids = batch["doc_id"][chunk]
            encoded = encoder.encode(batch["text"][chunk])
            for doc_id, ids in zip(doc_ids.to_pylist(), encoded, strict=True):
                yield doc_id, np.concatenate(
                    (ids.values.to_numpy().astype(eos.dtype), eos)
                )
            pa.default_memory_pool().release_unused()


def _pack_shards(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Pack one partition's documents into shards, numbered to preserve partition order."""
    shard_ids = count(TaskContext.get().partitionId() << 32)
    pending, token_count = [], 0
    for doc_id, ids in documents:
        if pending and token_count + len(ids) > shard_tokens:
            yield _shard_to_record_batch(pack_shard(next(shard_ids), pending))
            pending, token_count = [], 0
        pending.append((doc_id, ids))
        token_count += len(ids)
    if pending:
        yield _shard_to_record_batch(pack_shard(next(shard_ids), pending))


def _shard_to_record_batch(shard: bytes) -> pa.RecordBatch:
    """Wrap the shard's bytes in a single-row record batch without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.array([0, len(shard)], np.int32)),
        pa.py_buffer(shard),
    ]
    return pa.record_batch({"shard": pa.Array.from_buffers(pa.binary(), 1, buffers)})


def _read_shard_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.to_pylist()
        rows = [
            {"file": entry["file"], **read_header(entry["head"])._asdict()}
            for entry in files
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _unpack_shards(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            shard = TokenShard(content.as_buffer())
            offsets = shard.offsets(0, len(shard))
            doc_ids = pa.array(shard.doc_ids(), pa.int64())
            for chunk in bounded_slices(np.diff(offsets), _TOKENS_PER_READ):
                bounds = offsets[chunk.start : chunk.stop + 1]
                ids = np.split(
                    shard.ids[bounds[0] : bounds[-1]].astype("<i4"),
                    bounds[1:-1] - bounds[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "shard": np.full(len(ids), shard.header.shard),
                        "offset": bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": [tokens.tobytes() for tokens in ids] if packed else ids,
                    }
                )
