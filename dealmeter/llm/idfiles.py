"""Compact token-id files in patched frame-of-reference blocks.

A page holds the ids of some consecutive documents in blocks of 128. Each block
keeps its least id and the differences to it in as many bits as most of them
need; the few larger ones lie in an exception list. A page starts with the
places of its blocks, so one block can be read without the others.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.tokens import BYTE_LEVEL, ChunkEncoder, partition_offsets, tokenizer_json
from dealmeter.session import new_run_dir

BLOCK = 128
HEADER = struct.Struct("<4sQI")  # magic, ids, exceptions
MAGIC = b"PFR1"
INDEX = np.dtype([("least", "<u4"), ("width", "u1"), ("start", "<u8"), ("patched", "<u4")])
PATCH = np.dtype([("at", "u1"), ("value", "<u4")])
PAGES = "part int, before long, n_ids long, doc_ids array<long>, doc_sizes array<long>, data binary"


def encode_page(ids: np.ndarray, kept: float = 0.98) -> bytes:
    """Pack ids; at least the share ``kept`` of each block fits its bit width, the rest is patched."""
    n = len(ids)
    blocks = np.full((-(-n // BLOCK), BLOCK), ids[-1] if n else 0, dtype=np.uint32)
    blocks.reshape(-1)[:n] = ids
    index = np.zeros(len(blocks), INDEX)
    index["least"] = blocks.min(axis=1, initial=2**32 - 1)
    deltas = blocks - index["least"][:, None]
    place = min(BLOCK - 1, int(np.ceil(kept * BLOCK)) - 1)
    usual = np.partition(deltas, place, axis=1)[:, place] if n else np.zeros(0, np.uint32)
    index["width"] = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    sizes = index["width"].astype(np.int64) * (BLOCK // 8)
    index["start"] = np.cumsum(sizes) - sizes
    large = deltas.astype(np.uint64) >> index["width"][:, None].astype(np.uint64) > 0
    block, at = np.nonzero(large)
    index["patched"] = np.searchsorted(block, np.arange(len(blocks)))
    patches = np.zeros(len(at), PATCH)
    patches["at"], patches["value"] = at, deltas[large]
    data = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(index["width"]):
        if width:
            mine = index["width"] == width
            bits = np.unpackbits(deltas[mine].astype(">u4").view(np.uint8), axis=1).reshape(-1, BLOCK, 32)
            packed = np.packbits(bits[:, :, 32 - width:].reshape(len(bits), -1), axis=1)
            data[index["start"][mine].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    return HEADER.pack(MAGIC, n, len(patches)) + index.tobytes() + patches.tobytes() + data.tobytes()


def decode_page(page: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks from ``first`` up to ``last`` (not included; default: all) of a page."""
    magic, n, patched = HEADER.unpack_from(page)
    if magic != MAGIC:
        raise ValueError("not a page of token ids")
    count = -(-n // BLOCK)
    last = count if last is None else min(last, count)
    whole = np.frombuffer(page, INDEX, count, HEADER.size)
    patches = np.frombuffer(page, PATCH, patched, HEADER.size + whole.nbytes)
    data = np.frombuffer(page, np.uint8, offset=HEADER.size + whole.nbytes + patches.nbytes)
    index = whole[first:last]
    deltas = np.zeros((len(index), BLOCK), np.uint32)
    for width in np.unique(index["width"]):
        if width:
            mine = index["width"] == width
            starts = index["start"][mine].astype(np.int64)[:, None]
            bits = np.unpackbits(data[starts + np.arange(int(width) * BLOCK // 8)], axis=1)
            wide = np.zeros((len(bits), BLOCK, 32), np.uint8)
            wide[:, :, 32 - width:] = bits.reshape(-1, BLOCK, width)
            deltas[mine] = np.packbits(wide.reshape(len(bits), -1), axis=1).view(">u4")
    ends = np.append(whole["patched"], patched).astype(np.int64)
    if len(index):
        own = patches[ends[first]:ends[last]]
        deltas[np.repeat(np.arange(len(index)), np.diff(ends[first:last + 1])), own["at"]] = own["value"]
    return (deltas + index["least"][:, None]).reshape(-1)[:n - first * BLOCK]


def write_id_files(docs: DataFrame, path: str, definition: str, end_id: int, chunks: str = BYTE_LEVEL,
                   page_ids: int = 1 << 18, id_col: str = "doc_id", text_col: str = "text",
                   special_ids: bool = True) -> None:
    """Tokenize all documents and write their ids to ``path`` in ascending id order.

    Documents are dealt out by ranges of their id, so each task writes one
    stretch of the order. A page ends after the document that brings it to
    ``page_ids`` ids. A null or empty text is just its end token; rows without
    an id come first; repeated ids lie next to each other, ordered by text. Strings of
    special tokens in a text become those tokens unless ``special_ids`` is false.
    """
    encoders: list[ChunkEncoder] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders[:] = encoders or [ChunkEncoder(definition, chunks, special_ids=special_ids)]
        part, before, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        names, sizes, ids, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            data = encode_page(np.frombuffer(b"".join(ids), "<u4"))
            row = {"part": part, "before": before, "n_ids": held, "doc_ids": names, "doc_sizes": sizes, "data": data}
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                 ("doc_sizes", pa.list_(pa.int64())), ("data", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(encoders[0].encode(text.as_py()) + end)
                names.append(doc_id.as_py())
                sizes.append(len(ids[-1]) // 4)
                held += sizes[-1]
                if held >= page_ids:
                    yield flush()
                    before, names, sizes, ids, held = before + held, [], [], [], 0
        if names:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, PAGES).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    pages = spark.read.schema(PAGES).parquet(path)
    offsets = partition_offsets(pages, "part", "n_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_page(row["data"]).astype("<u4").tobytes()
                stops = np.cumsum([0, *row["doc_sizes"]])
                docs = [ids[4 * a:4 * b] for a, b in zip(stops[:-1], stops[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(stops[:-1] + offsets[row["part"]] + row["before"], pa.int64()),
                     pa.array(row["doc_sizes"], pa.int64()), pa.array([crc32(d) for d in docs], pa.int64()),
                     pa.array(docs, pa.binary())], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return pages.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def document_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as byte-level token ids and list what the files hold."""
    path = new_run_dir(spark, "token-ids")
    write_id_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                   tokenizer_json("byte_bpe_50k.json"), end_id=0)
    return read_id_files(spark, path).drop("ids")
