"""A hidden Markov language model over words, trained and applied on whole corpora.

Latent states emit word classes, and a class emits its words by their counts.
The most frequent words are classes of their own; all other words share a class
with words of the same ending. So the chain stays small however many words the
corpus has, while word counts cover all of them. Baum-Welch sums expected counts
over all partitions; the scaled forward recursion then gives the exact
probability of each text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dealmeter.llm.words import lower_words, stored

ENDINGS = 1024  # classes of rarer words
SEGMENT = 64  # training reads texts in runs of so many words
END = "\n"  # the end token; no word holds a blank


def word_key(word: str) -> int:
    """64-bit key of a word, signed. Two words of a corpus share one about once in 10^19 pairs."""
    key = xxh64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def ending(word: str) -> int:
    return crc32(word[-3:].encode()) % ENDINGS


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents the model never learns from, and for rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(True))


@dataclass
class Vocabulary:
    """Totals of the training words and the counts of the most frequent ones, which every task holds."""

    tokens: int
    distinct: int
    counts: dict[int, int]  # by word key, most frequent first
    classes: dict[int, int]  # of the words that are classes of their own
    class_totals: np.ndarray  # log10 of what the words of each ending share

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


class Lexicon(dict):
    """What a task needs of each word it has met: number in ``class_of``, ``count_of`` (0: ask the table), ``keys``."""

    def __init__(self, vocabulary: Vocabulary, size: int = 1_000_000):
        super().__init__()
        self.vocabulary, self.size = vocabulary, size
        self.class_of, self.count_of, self.keys = np.zeros(size, np.uint16), np.zeros(size), np.zeros(size, np.int64)

    def __missing__(self, word: str) -> int:
        n, key = len(self), word_key(word)
        if n == len(self.keys):  # one text alone may hold more words than planned
            self.class_of, self.count_of, self.keys = (np.resize(x, 2 * n) for x in (self.class_of, self.count_of, self.keys))
        own = self.vocabulary.classes.get(key)
        self.class_of[n] = ENDINGS + own if own is not None else ending(word)
        self.count_of[n] = self.vocabulary.counts.get(key, 0)
        self.keys[n] = key
        self[word] = n
        return n

    def numbers(self, words: list[str]) -> np.ndarray:
        if len(self) > self.size // 2:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def count_words(rows: DataFrame) -> DataFrame:
    """``key, ending, n`` of all words and ends in ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(chain.from_iterable(lower_words(t.as_py()) for t in batch.column(0)))
            counts[END] += len(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(word_key, counts), pa.int64()), pa.array(map(ending, counts), pa.int32()),
                 pa.array(counts.values(), pa.int64())], ["key", "ending", "n"])

    return rows.select("text").mapInArrow(run, "key long, ending int, n long").groupBy("key", "ending").agg(
        F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, own_classes: int, held_counts: int) -> Vocabulary:
    # Words are ranked by steps of their count, so that no more than ``held_counts`` reach the driver.
    step = F.floor(F.log2("n") * 64)
    least, held = None, 0
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += r["count"]
        if held > held_counts:
            break
        least = r["step"]
    frequent = sorted(counts.where(step >= least).collect(), key=lambda r: (-r["n"], r["key"])) if least is not None else []
    own = {r["key"]: i for i, r in enumerate(frequent[:own_classes])}
    shared = np.full(ENDINGS, 0.5)
    tokens = distinct = 0
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        shared[r["ending"]] += r["n"] + 0.5 * r["v"]
        tokens, distinct = tokens + r["n"], distinct + r["v"]
    for r in frequent[:own_classes]:
        shared[r["ending"]] -= r["n"] + 0.5
    return Vocabulary(tokens, distinct, {r["key"]: r["n"] for r in frequent}, own, np.log10(shared))


TEXTS = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, counted double, emitted double, "
         "classes binary, rare array<struct<key:long,n:long>>")


def _read_texts(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Class numbers and count sums of every text; words whose count no task holds are listed in ``rare``."""
    rare = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, row = Lexicon(vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = []
                for text in part.column(2):
                    numbers = lexicon.numbers([*lower_words(text.as_py()), END])
                    classes, counts = lexicon.class_of[numbers], lexicon.count_of[numbers]
                    logs = np.log10(np.maximum(counts, 1) + 0.5) * (counts > 0)
                    shared = classes < ENDINGS
                    emitted = logs[shared].sum() - vocabulary.class_totals[classes[shared]].sum()
                    keys, n = np.unique(lexicon.keys[numbers[counts == 0]], return_counts=True)
                    found.append((len(numbers), int((counts > 0).sum()), logs.sum(), emitted, classes.tobytes(), keys, n))
                sizes, known, counted, emitted, classes, keys, n = zip(*found, strict=True)
                words = pa.StructArray.from_arrays([pa.array(np.concatenate(keys), pa.int64()),
                                                    pa.array(np.concatenate(n), pa.int64())], ["key", "n"])
                offsets = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(part))), part.column(0), part.column(1), pa.array(sizes, pa.int64()),
                     pa.array(known, pa.int64()), pa.array(counted, pa.float64()), pa.array(emitted, pa.float64()),
                     pa.array(classes, pa.binary()), pa.ListArray.from_arrays(offsets, words).cast(rare)],
                    [f.split()[0] for f in TEXTS.split(", ")])
                row += len(part)

    return rows.select("doc_id", "held_out", "text").mapInArrow(run, TEXTS)


@dataclass
class Chain:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # [class, state]

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Baum-Welch: expected starts, moves and emissions in runs of the texts, as one flat array."""
        runs = [t[i:i + SEGMENT] for t in texts for i in range(0, len(t), SEGMENT)]
        starts, moves, emits = np.zeros_like(self.start), np.zeros_like(self.moves), np.zeros_like(self.emits)
        for at in range(0, len(runs), 2000):
            part = runs[at:at + 2000]
            sizes = np.array([len(r) for r in part])
            inside = np.arange(sizes.max())[:, None] < sizes
            seen = np.zeros(inside.T.shape, np.int64)
            seen[inside.T] = np.concatenate(part)
            seen = seen.T
            chance = np.where(inside[:, :, None], self.emits[seen], 1.0)  # past its end a run says nothing
            ahead, scale = np.empty_like(chance), np.empty((*inside.shape, 1))
            state = self.start
            for t in range(len(seen)):
                state = (state @ self.moves if t else state) * chance[t]
                scale[t] = state.sum(axis=1, keepdims=True)
                ahead[t] = state = state / scale[t]
            back = np.ones_like(ahead[0])
            for t in range(len(seen) - 1, -1, -1):
                share = ahead[t] * back * inside[t][:, None]
                for k in range(len(starts)):
                    emits[:, k] += np.bincount(seen[t], share[:, k], len(emits))
                if t:
                    back = chance[t] * back / scale[t]
                    moves += self.moves * (ahead[t - 1].T @ (back * inside[t][:, None]))
                    back = back @ self.moves.T
                else:
                    starts += share.sum(axis=0)
        return np.concatenate([starts, moves.reshape(-1), emits.reshape(-1)])

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact probability of each whole text by the scaled forward recursion, many texts side by side."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order]) if texts else np.zeros(0, np.int64)
        begins = np.cumsum(sizes) - sizes
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")  # texts longer than t
        state, total = np.tile(self.start, (len(texts), 1)), np.zeros(len(texts))
        for t, n in enumerate(active.tolist()):
            state = (state[:n] @ self.moves if t else state[:n]) * self.emits[flat[begins[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def first_chain(states: int, classes: int) -> Chain:
    """States that tend to last, with emissions near uniform but not alike."""
    emits = np.random.default_rng(0).gamma(2.0, size=(classes, states))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Chain(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))


def train_chain(texts: DataFrame, states: int, classes: int, rounds: int) -> Chain:
    """Baum-Welch over all rows of ``classes``; each round sums one number per parameter over all partitions."""
    model = first_chain(states, classes)
    for _ in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], model: Chain = model) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                total = total + model.expected_counts([np.frombuffer(c.as_py(), np.uint16) for c in batch.column(0)])
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

        sums = texts.select("classes").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        flat = np.zeros(states + states * states + states * classes)
        flat[sums["at"].to_numpy(np.int64)] = sums["n"]
        start, moves, emits = np.split(flat + 0.01, [states, states + states * states])
        moves, emits = moves.reshape(states, states), emits.reshape(classes, states)
        model = Chain(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", states: int = 8, rounds: int = 6,
                own_classes: int = 3000, held_counts: int = 65536) -> DataFrame:
    """Log10 probability of every whole text under word counts alone and under the model.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, one row per input row. Both learn from all documents that are not
    held out. A null or empty text is just its end token. Rows without an id
    are held out. ``own_classes`` words are classes of their own; the counts of
    up to ``held_counts`` words are held by every task, all others are joined.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "held_out", held_out(F.col("doc_id")))
    counts = stored(count_words(rows.where(~F.col("held_out"))), "word-counts")
    vocabulary = _vocabulary(counts, own_classes, held_counts)
    texts = stored(_read_texts(rows, vocabulary), "text-classes")
    model = train_chain(texts.where(~F.col("held_out")), states, ENDINGS + len(vocabulary.classes), rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.log10_likelihood([np.frombuffer(c.as_py(), np.uint16) for c in batch.column(6)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(found)], [*batch.schema.names[:6], "chain"])

    scored = texts.select("row", "doc_id", "held_out", "n_tokens", "n_known", F.struct("counted", "emitted").alias("sums"),
                          "classes").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
             "sums struct<counted:double,emitted:double>, chain double")
    rare = texts.select("row", F.inline("rare")).join(counts.select("key", F.col("n").alias("c")), "key", "left").groupBy(
        "row").agg(F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more_known"),
                   F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("sums.counted") + more - F.col("n_tokens") * float(np.log10(vocabulary.total))).alias("base_score"),
        (F.col("chain") + F.col("sums.emitted") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of all documents."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
