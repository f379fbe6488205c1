"""SimHash near-duplicates, linked through anchor points of a covering code.

A fingerprint holds 64 majority votes of the text's shingle hashes. Two
fingerprints link when they differ in few bits. To find such pairs without
comparing all, each fingerprint is cut into blocks of 32 bits: a pair within
``max_distance`` agrees on one block up to ``max_distance // 2`` bits. Of each
block, 31 bits are covered by the Hamming code of length 31: every value lies
within one bit (the covering radius) of exactly one code word, its home anchor.
A fingerprint is copied to every anchor within covering radius plus threshold,
so it meets each of its neighbours at the neighbour's home anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dealmeter.llm.components import connected_components
from dealmeter.llm.words import lower_words, stored

CODE_BITS = 31
SYNDROME_BITS = 5


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned integer.

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter
    text is one shingle, and a text without words has fingerprint zero. A bit
    is set when over half of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = lower_words(text)
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    else:
        shingles = [" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        part = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits``: one row per input row, ``bits`` being the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, bits long")


def _syndrome(value: Column) -> Column:
    """XOR of the positions (from 1) of the set bits: where to flip a bit to reach a code word; 0 if it is one."""
    out = F.lit(0)
    for k in range(SYNDROME_BITS):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1)
        parity = F.bit_count(value.bitwiseAND(F.lit(mask).cast("long"))) % 2
        out = out + parity * (1 << k)
    return out


def _flips(syndrome: int, radius: int) -> list[int]:
    """Every change of at most ``radius`` bits that leads from a value with this syndrome to a code word."""
    found = []
    for n in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), n):
            total = 0
            for p in positions:
                total ^= p
            if total == syndrome:
                found.append(sum(1 << (p - 1) for p in positions))
    return found


def linked_fingerprints(bits: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints (column ``bits``, distinct) at most ``max_distance`` bits apart."""
    threshold = max_distance // 2
    copies = F.array(*[F.array(*[F.lit(m).cast("long") for m in _flips(s, 1 + threshold)])
                       for s in range(CODE_BITS + 1)])
    home = F.array(*[F.lit(_flips(s, 1)[0]).cast("long") for s in range(CODE_BITS + 1)])
    blocks = bits.select("bits", F.explode(F.array(
        F.struct(F.lit(0).alias("block"), F.col("bits").bitwiseAND(F.lit(2**CODE_BITS - 1)).alias("part")),
        F.struct(F.lit(1).alias("block"),
                 F.shiftrightunsigned("bits", 32).bitwiseAND(F.lit(2**CODE_BITS - 1)).alias("part")),
    )).alias("x")).select("bits", "x.block", "x.part").withColumn("syndrome", _syndrome(F.col("part")))
    anchor = F.col("part").bitwiseXOR(F.col("flip")) * 2 + F.col("block")
    homes = blocks.withColumn("flip", home[F.col("syndrome")]).select(anchor.alias("anchor"), F.col("bits").alias("a"))
    spread = blocks.withColumn("flip", F.explode(copies[F.col("syndrome")])).select(
        anchor.alias("anchor"), F.col("bits").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # Spark sizes the copies as if there were one for each fingerprint, not dozens. Without the hint it may
    # broadcast them all, which takes some two kilobytes of the driver's memory for each fingerprint.
    met = homes.hint("merge").join(spread, "anchor")
    return met.where(near & (F.col("a") < F.col("b"))).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by links of at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id reachable. Equal fingerprints
    are compared once, however many documents share them. Null, empty and
    blank texts have fingerprint zero and link like any other. Rows with a
    null id keep a row; their component is null unless another member has an
    id. Repeated rows stay repeated. An empty table gives an empty result.
    ``max_distance`` is at most 3: beyond it two blocks would no longer do.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("bits"), max_distance), "fingerprint-links")
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits"))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(firsts, "root").select("bits", "component_id")
    # Files of few bytes can hold many fingerprints, one for each document: a merge join broadcasts none of them.
    return prints.hint("merge").join(members, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles and at most 3 differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each near-duplicate group.

    The document with the smallest id stays. Rows that share that id count as
    copies of one document, of which one stays. Rows without an id cannot be
    told apart and stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    leaders = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies"))
    leaders = stored(leaders, "leaders").withColumnRenamed("doc_id", "__leader")
    same = docs[id_col].cast("long") == F.col("__leader")
    single = docs.join(leaders.where("copies = 1"), same, "left_semi")
    repeated = docs.join(leaders.where("copies > 1"), same, "left_semi").dropDuplicates([id_col])
    return single.union(repeated).union(docs.where(F.col(id_col).isNull()))
