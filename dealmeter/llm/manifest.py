"""A Merkle manifest of a table: one root digest vouches for every row.

Row digests are the leaves; eight consecutive nodes make their parent, per group
(a language) and then over the groups. The tree is cut into aligned blocks of
four levels. One task hashes a block, whose top is a leaf of the next tier of
blocks, so no group is ever in one place, however large.

Changed rows do not alter the tree: each starts a version of its own that copies
only the ancestors of its leaf and shares all other nodes. Inside the leaf's
block the version meets its siblings directly; above it, it goes on with the
siblings that the tiers of blocks hand down.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealmeter.llm.words import stored

FANOUT = 8
LEVELS = 4  # of one block
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"
PROOF = ("group string, id long, leaf string, group_root string, root string, proof_sha256 string, "
         "folded_root string, copied array<string>")


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 over a row's values, each with its length in bytes before it and null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes of each level above ``nodes``, these included: ``levels`` more, or (None) until one remains."""
    tree = [nodes]
    while len(tree) <= levels if levels is not None else len(tree[-1]) > 1:
        below = tree[-1]
        tree.append([_hash(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return tree


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands before and after the node, and after each of its ancestors, within their runs of siblings."""
    steps = []
    for level in tree[:-1]:
        first = at - at % FANOUT
        steps.append(("".join(level[first:at]), "".join(level[at + 1:first + FANOUT])))
        at //= FANOUT
    return steps


def copy_path(leaf: str, steps: list[tuple[str, str]]) -> list[str]:
    """The ancestors that a version with this leaf has for its own, from the lowest to the root."""
    path = []
    for before, after in steps:
        leaf = _hash([before, leaf, after])
        path.append(leaf)
    return path


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at`` (place in the group, from 0) and ``size`` (rows of the group) to rows sorted by ``order``.

    Ranges of the order are sorted apart; each counts its rows per group, and the
    counts of the ranges before it are added. There is one count per range and group.
    """
    rows = stored(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn(
        "row", F.monotonically_increasing_id()), "manifest-leaves").withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("part", "group").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy("group")
    runs = stored(runs.select(
        F.col("part").alias("p"), F.col("group").alias("g"), F.sum("n").over(of_group).alias("size"),
        (F.sum("n").over(of_group.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")),
        "manifest-runs", lookup=True)
    return rows.join(runs, (F.col("part") == F.col("p")) & F.col("group").eqNullSafe(F.col("g"))).withColumn(
        "at", F.col("row") + F.col("shift")).drop("row", "part", "p", "g", "shift")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Gather ``group, at, size, id, leaf, changed`` into blocks, one row each, with the digest of their top."""
    width = FANOUT**levels
    gathered = nodes.groupBy("group", F.expr(f"at div {width}").alias("block")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", "id", "leaf", "changed"))).alias("m"))
    gathered = gathered.select("group", "block", "size", F.col("m.id").alias("ids"), F.col("m.leaf").alias("leaves"),
                               F.col("m.changed").alias("changes"))

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [climb(leaves.as_py(), levels if size.as_py() > width else None)[-1][0]
                    for size, leaves in zip(batch.column("size"), batch.column("leaves"), strict=True)]
            yield batch.append_column("top", pa.array(tops, pa.string()))

    schema = ("group string, block long, size long, ids array<long>, leaves array<string>, changes array<string>, "
              "top string")
    return stored(gathered.mapInArrow(top, schema), "manifest-blocks")


def _tree(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The lowest tier of blocks with the way from each to its group's root (``above``), and the groups' roots."""
    width = FANOUT**levels
    blocks = _blocks(nodes, levels)
    unfinished = blocks.where(F.col("size") > width)
    roots = blocks.where(F.col("size") <= width).select("group", F.col("top").alias("root"))
    if unfinished.isEmpty():
        return blocks.withColumn("above", F.array().cast(STEPS)), roots
    upper, upper_roots = _tree(unfinished.select(
        "group", F.col("block").alias("at"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("block").alias("id"),
        F.col("top").alias("leaf"), F.lit(None).cast("string").alias("changed")), levels)
    ways = stored(_ways(upper, levels), "manifest-ways", lookup=True)
    blocks = blocks.join(ways, F.col("group").eqNullSafe(F.col("g")) & (F.col("block") == F.col("id")), "left")
    return (blocks.withColumn("above", F.coalesce("above", F.array().cast(STEPS))).drop("g", "id"),
            roots.union(upper_roots))


def _ways(blocks: DataFrame, levels: int) -> DataFrame:
    """``g, id, above``: the siblings on the way from each member of the blocks to its group's root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("g", pa.string()), ("id", pa.int64()), ("above", pa.list_(
            pa.struct([("before", pa.string()), ("after", pa.string())])))])
        for row in _rows(batches):
            tree = climb(row["leaves"], levels if row["size"] > FANOUT**levels else None)
            yield pa.RecordBatch.from_pylist(
                [{"g": row["group"], "id": i, "above": [
                    *({"before": before, "after": after} for before, after in siblings(tree, at)), *row["above"]]}
                 for at, i in enumerate(row["ids"])], schema)

    return blocks.select("group", "size", "ids", "leaves", "above").mapInArrow(run, f"g string, id long, above {STEPS}")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries, one at a time: a block holds thousands of digests."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def prove(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the tree over ``group, id, leaf, changed`` and prove every row against its root.

    ``leaf`` is the row's digest, ``changed`` the digest of a changed version of
    it or null. Leaves ascend by id within their group, groups by name, null
    first; rows repeated under one id lie next to each other. Returns per row
    ``group, id, leaf``, the roots of its group and of all, ``proof_sha256``
    (digest of all siblings up to the root, level by level, from left to right),
    ``copied`` (the nodes that the changed version does not share, from its
    leaf's parent to its root; null without a change) and ``folded_root`` (the root
    that the row's present digest leads to). An empty table gives an empty result.
    """
    blocks, group_roots = _tree(_placed(rows.select("group", "id", "leaf", "changed"), ["id", "leaf"]), levels)
    groups = stored(_placed(group_roots.select(
        F.lit("all").alias("group"), F.col("group").alias("name"), F.col("root").alias("leaf"),
        F.lit(None).cast("string").alias("changed")), ["name"]).withColumn("id", F.col("at")), "manifest-groups")
    top, roots = _tree(groups, levels)
    root = (roots.first() or [None, None])[1]
    over = groups.select(F.col("name").alias("g"), F.col("leaf").alias("group_root"), "id").join(
        _ways(top, levels).select("id", F.col("above").alias("over")), "id").drop("id")
    blocks = blocks.join(stored(over, "manifest-groups", lookup=True), F.col("group").eqNullSafe(F.col("g")))
    schema = pa.schema([("group", pa.string()), ("id", pa.int64()), ("leaf", pa.string()), ("group_root", pa.string()),
                        ("root", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string()),
                        ("copied", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tree = climb(row["leaves"], levels if row["size"] > FANOUT**levels else None)
            upper = [(s["before"], s["after"]) for s in row["above"] + row["over"]]
            shared = "".join(before + after for before, after in upper)
            found = []
            for at, (leaf, changed) in enumerate(zip(row["leaves"], row["changes"], strict=True)):
                steps = siblings(tree, at)
                path = copy_path(changed or leaf, steps + upper)
                found.append((row["group"], row["ids"][at], leaf, row["group_root"], root,
                              _hash([*(before + after for before, after in steps), shared]),
                              path[-1] if path else changed or leaf, path if changed else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    return blocks.select("group", "size", "ids", "leaves", "changes", "above", "over", "group_root").mapInArrow(run, PROOF)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove all documents against their manifest, a third of them with their text tampered with.

    Where 3 divides the CRC-32 of the id, A-Z in the text are lower-cased; those
    rows are verified only if that changes nothing.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, record_digest(
        [lower if c == "text" else F.col(c) for c in RECORD]))
    return prove(docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), record_digest([F.col(c) for c in RECORD]).alias("leaf"),
        tampered.alias("changed"))).select(
        F.col("id").alias("doc_id"), "leaf", F.col("group_root").alias("subroot"), "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
