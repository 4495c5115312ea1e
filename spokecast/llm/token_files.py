"""Read and write token ids as range-coded, checksummed blocks of whole documents in ascending ``doc_id`` order.

Each block can be decoded independently. All integers are little-endian::

    "SPKT", version u8, document count u32, index bytes u32, CRC-32 of the ids as u32
    index: zlib-compressed doc_id deltas (i64) followed by document lengths (i64)
    token ids, as written by ``range_coder.encode``
    CRC-32 of all preceding bytes

Blocks are stored in order as rows (``number``, ``n_ids``, ``block``) in uncompressed Parquet files.
This lets Spark commit them on any file system, and failed or retried tasks leave no partial output.

A null or empty text is encoded as just the end-of-document id. Rows with duplicate ``doc_id`` values
are all written, ordered by text hash, because multi-epoch data mixes need them. Rows with a null
``doc_id`` are dropped, and other columns are ignored.
"""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from spokecast.llm.documents import sanitise_text
from spokecast.llm.range_coder import decode, encode
from spokecast.llm.tokenizing import TextEncoder, CachedWordEncoder
from spokecast.llm.words import Lists, sizes_to_offsets, iter_row_chunks
from spokecast.operators.lookup import Lookup
from spokecast.operators.ranking import with_prefix_sum
from spokecast.sources.outputs import sort_globally

_MAGIC, _VERSION = b"SPKT", 1
_HEADER_FORMAT = "<4sBIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_BLOCK_SCHEMA = "number LONG, n_ids LONG, block BINARY"
# Use small row groups so that writers and readers buffer only a few blocks at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum or header validation."""


@dataclass(frozen=True)
class EncodingConfig:
    """Settings for tokenizing texts and packing them into blocks.

    Attributes:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        end_id: End-of-document token id appended to each document.
        by_word: Whether the tokenizer supports encoding each distinct word once; see ``CachedWordEncoder``.
        block_ids: Target number of ids per block. A block ends with the document that reaches this count.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False
    block_ids: int = 4_000_000


def write_token_files(docs: DataFrame, path: str, config: EncodingConfig) -> None:
    """Tokenize each text without truncation and write the blocks to ``path``, which must not already exist."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(config.tokenizer_file).read_text("utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = (
                CachedWordEncoder if config.by_word else TextEncoder
            )(tokenizer_bc.value["json"])
        documents = _encode_documents(
            batches, tokenizer_bc.value["encoder"], config.end_id
        )
        first_block_number = TaskContext.get().partitionId() << 32
        for block_number, (n_ids, block) in enumerate(
            _iter_blocks(documents, config.block_ids), first_block_number
        ):
            yield pa.record_batch(
                {"number": [block_number], "n_ids": [n_ids], "block": [block]}
            )

    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitise_text()
    )
    sorted_texts = sort_globally(
        texts.withColumn("text_hash", xxhash64("text")), "doc_id", "text_hash"
    )
    sorted_texts.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (offset in the global token stream), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    block_offsets = with_prefix_sum(
        blocks.select("number", "n_ids"), ["number"], "start", weight="n_ids"
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                doc_ids, token_ids = unpack_block(block.as_py())
                columns = [
                    doc_ids,
                    start + token_ids.bounds[:-1],
                    token_ids.sizes,
                    token_ids.to_binary(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks_with_offsets = (
        Lookup.measured(block_offsets.drop("n_ids"), ["number"])
        .onto_summary(blocks)
        .select("start", "block")
    )
    return blocks_with_offsets.mapInArrow(
        decode_partition, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


def pack_block(doc_ids: np.ndarray, token_ids: Lists) -> bytes:
    """Serialize tokenized documents into a single block."""
    index = zlib.compress(
        np.concatenate((np.diff(doc_ids, prepend=0), token_ids.sizes))
        .astype("<i8")
        .tobytes()
    )
    ids_checksum = zlib.crc32(np.asarray(token_ids.values, "<u4"))
    body = (
        struct.pack(
            _HEADER_FORMAT, _MAGIC, _VERSION, len(doc_ids), len(index), ids_checksum
        )
        + index
        + encode(token_ids.values)
    )
    return body + _checksum(body)


def unpack_block(block: bytes) -> tuple[np.ndarray, Lists]:
    """Deserialize a block into document ids and per-document token ids, verifying both checksums."""
    body = block[:-_CHECKSUM_BYTES]
    if len(body) < _HEADER_BYTES or _checksum(body) != block[-_CHECKSUM_BYTES:]:
        raise CorruptBlockError("the block does not match its checksum")
    magic, version, n_docs, index_bytes, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    if (magic, version) != (_MAGIC, _VERSION):
        raise CorruptBlockError(f"not a token block of version {_VERSION}")
    payload_offset = _HEADER_BYTES + index_bytes
    index = np.frombuffer(zlib.decompress(body[_HEADER_BYTES:payload_offset]), "<i8")
    token_ids = decode(body[payload_offset:])
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return np.cumsum(index[:n_docs]), Lists(token_ids, sizes_to_offsets(index[n_docs:]))


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in iter_row_chunks(batches):
        token_ids = encoder.encode(chunk["text"])
        terminated_ids = Lists(
            np.insert(token_ids.values, token_ids.bounds[1:], end_id),
            sizes_to_offsets(token_ids.sizes + 1),
        )
        yield from zip(chunk["doc_id"].to_pylist(), terminated_ids)


def _iter_blocks(
    documents: Iterator[tuple[int, np.ndarray]], ids_per_block: int
) -> Iterator[tuple[int, bytes]]:
    while True:
        doc_ids, token_arrays, offsets = [], [], [0]
        for doc_id, token_ids in documents:
            doc_ids.append(doc_id)
            token_arrays.append(token_ids)
            offsets.append(offsets[-1] + len(token_ids))
            if offsets[-1] >= ids_per_block:
                break
        if not doc_ids:
            return
        yield offsets[-1], pack_block(
            np.array(doc_ids), Lists(np.concatenate(token_arrays), np.array(offsets))
        )
