"""Near-duplicate embeddings by cross-polytope hashing with verified pairs.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard
transforms); the axis it then lies closest to is its hash. Several hashes name
its bucket in each of several tables. A vector also probes the buckets it
missed most narrowly. Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.components import connected_components
from dealmeter.llm.words import stored

ROUNDS = 3
BLOCK_ROWS = 1000
SMALL_CELL = 64
PAIRS_AT_ONCE = 100_000


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply a fast Hadamard transform, once for each row of ``signs``."""
    size = signs.shape[1]
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for flips in signs:
        out = out * flips
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, size)
            step *= 2
        out = out / np.sqrt(size)
    return out


def buckets(vectors: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """Bucket numbers ``[vector, table, probe]``; probe 0 is the home, the others are the nearest misses."""
    size = 1 << max(1, int(np.ceil(np.log2(max(2, vectors.shape[1])))))
    flips = np.random.default_rng(0).choice([-1.0, 1.0], (tables, hashes, ROUNDS, size))
    out = np.zeros((len(vectors), tables, probes + 1), np.int64)
    rows = np.arange(len(vectors))[:, None]
    for t in range(tables):
        homes, others, losses = [], [], []
        for h in range(hashes):
            turned = rotate(vectors, flips[t, h])
            order = np.argsort(-np.abs(turned), axis=1)[:, :probes + 1]
            near = turned[rows, order]
            axis = order * 2 + (near < 0)
            homes.append(axis[:, 0])
            others.append(axis[:, 1:])
            losses.append(np.abs(near[:, :1]) - np.abs(near[:, 1:]))
        weights = [(2 * size) ** h for h in range(hashes)]
        home = sum(a * w for a, w in zip(homes, weights, strict=True))
        moved = np.concatenate([home[:, None] + (o - a[:, None]) * w
                                for o, a, w in zip(others, homes, weights, strict=True)], axis=1)
        best = np.argsort(np.concatenate(losses, axis=1), axis=1)[:, :probes]
        out[:, t, 0], out[:, t, 1:] = home, moved[rows, best]
    return out


def _close_pairs(cells: pd.DataFrame, starts: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of row pairs within one cell whose cosine reaches the limit.

    Rows of small cells are compared with those 1, 2, 3... places further on,
    over all cells at once; each large cell is one matrix product.
    """
    vectors = np.stack(cells["vector"].to_numpy())
    block, one, two = (cells[c].to_numpy() for c in ("block", "one", "two"))
    sizes = np.diff(np.append(starts, len(cells)))
    ends = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(np.repeat(sizes <= SMALL_CELL, sizes))
    lefts, rights = [], []
    for step in range(1, SMALL_CELL):
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            break
        close = np.einsum("ij,ij->i", vectors[rows], vectors[rows + step]) >= least_cosine
        i = rows[close]
        i = i[(one[i] == two[i]) | (block[i] != block[i + step])]
        lefts.append(i)
        rights.append(i + step)
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        cell = np.arange(start, start + size)
        left, right = cell[block[cell] == one[start]], cell[block[cell] == two[start]]
        i, j = np.nonzero(vectors[left] @ vectors[right].T >= least_cosine)
        i, j = left[i], right[j]
        once = (i < j) | (one[start] != two[start])
        lefts.append(i[once])
        rights.append(j[once])
    return (np.concatenate(lefts), np.concatenate(rights)) if lefts else (rows[:0], rows[:0])


def _counted_here(cells: pd.DataFrame, i: np.ndarray, j: np.ndarray, tables: int) -> np.ndarray:
    """Whether a pair belongs to this bucket: one that meets in several buckets counts in the first of them only."""
    codes = np.stack(cells["codes"].to_numpy()).reshape(len(cells), tables, -1)
    table, bucket = cells["table"].to_numpy(), cells["bucket"].to_numpy()
    parts = [np.zeros(0, bool)]
    for start in range(0, len(i), PAIRS_AT_ONCE):
        a, b = i[start:start + PAIRS_AT_ONCE], j[start:start + PAIRS_AT_ONCE]
        u, v = codes[a], codes[b]
        shared = (u[:, :, :, None] == v[:, :, None, :]).any(axis=3)
        first_table = shared.any(axis=2).argmax(axis=1)
        first = np.where(shared, u, np.iinfo(np.int64).max).min(axis=2)[np.arange(len(a)), first_table]
        parts.append((first_table == table[a]) & (first == bucket[a]))
    return np.concatenate(parts)


def _cell_links(cells: pd.DataFrame, starts: np.ndarray, tables: int, least_cosine: float) -> pd.DataFrame:
    """Links within whole cells: how many each row has, and a root it is connected to there."""
    i, j = _close_pairs(cells, starts, least_cosine)
    mine = _counted_here(cells, i, j, tables)
    i, j = i[mine], j[mine]
    nodes, copies = cells["node"].to_numpy(), cells["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
    root = nodes.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype(np.int64), "root": root[linked]})


def link_vectors(vectors: DataFrame, least_cosine: float = 0.98, tables: int = 4, hashes: int = 2, probes: int = 2,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row.
    Equal vectors are hashed and compared once. Full buckets are cut into
    blocks that are compared pair by pair in separate tasks. Vectors that are
    null, empty or zero, hold null or non-finite components, or have no label
    link with nothing. Vectors of different length are never linked. A row
    without an id still counts as a link of others. ``hashes`` sets how fine
    the buckets are; add one when the collection outgrows them.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    named = rows.withColumn("node", F.when(sound, F.xxhash64("label", "vector")))
    distinct = named.where("node is not null").groupBy("node", "label", "vector").agg(F.count("*").alias("copies"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].map(len)):
                for start in range(0, len(same), 5000):
                    part = same.iloc[start:start + 5000]
                    matrix = np.stack(part["vector"].to_numpy())
                    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # else very large values overflow
                    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                    codes = buckets(matrix, tables, hashes, probes)
                    yield pd.DataFrame({"node": part["node"], "label": part["label"].astype(str) + f"/{size}",
                                        "copies": part["copies"], "vector": list(matrix),
                                        "codes": list(codes.reshape(len(part), -1))})

    placed = stored(distinct.mapInPandas(
        place, "node long, label string, copies long, vector array<double>, codes array<long>"), "vector-buckets")
    spots = F.explode(F.array(*[F.struct(F.lit(i // (probes + 1)).alias("table"), F.col("codes")[i].alias("bucket"))
                                for i in range(tables * (probes + 1))])).alias("spot")
    spread = placed.select("*", spots).select("*", "spot.table", "spot.bucket").drop("spot")
    where = ["label", "table", "bucket"]
    full = spread.groupBy(*where).agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    cells = spread.join(full, where).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).select(
        "*", other).select("node", "copies", "vector", "codes", "block", *where, F.least("block", "other").alias("one"),
                           F.greatest("block", "other").alias("two"))
    key = [*where, "one", "two"]

    def linked(cells: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, same in cells.groupby(cells["vector"].map(len)):
            new = (same[key] != same[key].shift()).any(axis=1).to_numpy()
            yield _cell_links(same, np.flatnonzero(new), tables, least_cosine)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last cell seen, which may go on in the next frame
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = (frame[key] == frame[key].iloc[-1]).all(axis=1).to_numpy().argmax()
            rest = frame.iloc[last:]
            yield from linked(frame.iloc[:last])
        if rest is not None:
            yield from linked(rest)

    links = stored(cells.repartition(*key).sortWithinPartitions(*key).mapInPandas(
        compare, "node long, links long, root long"), "vector-links")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector-components")
    groups = named.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), (F.count("*") - 1).alias("others")).join(degrees, "node", "left").join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = groups.join(firsts, "root").select(
        "node", (F.col("others") + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return named.select("vec_id", "node").join(members, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at cosine 0.98 within equal labels."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), hashes=3)
