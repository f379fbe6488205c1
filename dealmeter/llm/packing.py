"""Pack tokenized documents into training sequences: concatenate all, then cut.

All documents form one long stream of token ids. Each partition numbers its
own tokens; the totals of the partitions before it give the place of each
document in the whole stream. Cutting the stream at every multiple of the
sequence length leaves padding in the last sequence only.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.tokens import BLANK_DROPPED, ChunkEncoder, partition_offsets, tokenizer_json
from dealmeter.llm.words import stored

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def tokenized(docs: DataFrame, definition: str, end_id: int, chunks: str = BLANK_DROPPED,
              special_ids: bool = True) -> DataFrame:
    """``doc_id, part, before, n, ids`` of columns ``doc_id, text``.

    ``ids`` are little-endian unsigned 32-bit integers, ``end_id`` last;
    ``before`` counts the partition's tokens that stand before the document.
    """
    encoders: list[ChunkEncoder] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders[:] = encoders or [ChunkEncoder(definition, chunks, special_ids=special_ids)]
        part, before, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        for batch in batches:
            ids = [encoders[0].encode(t.as_py()) + end for t in batch.column(1)]
            starts = []
            for x in ids:
                starts.append(before)
                before += len(x) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "part", "before", "n", "ids"])

    return docs.mapInArrow(run, "doc_id long, part int, before long, n long, ids binary")


def pack(docs: DataFrame, definition: str, end_id: int, sequence_length: int = 2048,
         id_col: str = "doc_id", text_col: str = "text", special_ids: bool = True) -> DataFrame:
    """Cut the stream of all documents' tokens into sequences of ``sequence_length``.

    Returns one row per piece: the document and where the piece starts in it,
    the sequence and where the piece lies there, its length and checksum, the
    document's token count, and the piece's ids (little-endian, 32 bits). A
    null or empty text is just its end token; rows with null or repeated ids
    are packed like others; an empty table gives no pieces. Strings of special
    tokens in a text become those tokens unless ``special_ids`` is false.
    """
    tokens = stored(tokenized(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                              definition, end_id, special_ids=special_ids), "packing")
    offsets = partition_offsets(tokens, "part", "n")
    names = [f.split()[0] for f in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, part, before, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at, start = offsets[part] + before, 0
                while start < n:
                    sequence, offset = divmod(at + start, sequence_length)
                    length = min(n - start, sequence_length - offset)
                    piece = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, start, length, crc32(piece), n, sequence, offset, piece))
                    start += length
            kinds = [pa.int64()] * 7 + [pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return tokens.mapInArrow(cut, PIECES)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences of 2,048 tokens."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` for sequences of 2,048 tokens of the word-level vocabulary, without the ids."""
    return pack(docs, tokenizer_json("word_bpe_49k.json"), end_id=1).drop("ids")
