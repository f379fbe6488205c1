"""Phrases whose words stand together more often than their parts suggest.

Each task feeds its texts to small acyclic automata: words lead from state to
state, and an arc's weight is how often the phrase up to it occurs. They are cut
by prefix ranges of the phrase order, and for each range the automata of all
tasks are united, their weights summed. What stays frequent becomes a table,
with which the automaton that cuts a phrase into its parts is composed: a join.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealmeter.llm.words import stored

ORDER = 4  # words of the longest phrase
LABEL_BITS = 16
MASK = (1 << LABEL_BITS) - 1
MAX_LABELS = (1 << LABEL_BITS) - 2
MAX_STARTS = 4_000_000  # phrase starts that one automaton takes in
SEGMENT = 1 << 14
END = b"."
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)


def piece_words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z lower-cased; an ``END`` parts its pieces."""
    return text.lower().translate(_ENDS).replace(END, b" . ").split()


class Automaton:
    """A weighted acyclic automaton over words.

    ``levels[d]`` holds the arcs of the (d+1)-th words, sorted by parent arc and
    word: steps from one arc's parent to the next one's, labels (places in the
    sorted ``words``) and weights, each in as few bytes as the largest needs.
    """

    def __init__(self, words: list[bytes], levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.words = words
        self.levels = [tuple(c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in level) for level in levels]

    @classmethod
    def of_sorted(cls, words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> Automaton:
        """Build from sorted distinct paths: up to four labels from 1 in 16 bits each, 0 after the last."""
        used = np.zeros(MASK + 1, bool)
        for depth in range(ORDER):
            used[paths >> np.uint64(LABEL_BITS * depth) & np.uint64(MASK)] = True
        used[0] = False
        place = np.cumsum(used) - 1
        levels, above = [], np.zeros(1, np.int64)
        for depth in range(ORDER):
            prefix = paths >> np.uint64(LABEL_BITS * (ORDER - 1 - depth))
            starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
            sums = np.add.reduceat(weights, starts)
            labels = (prefix[starts] & np.uint64(MASK)).astype(np.int64)
            real = labels > 0
            starts, parents = starts[real], np.searchsorted(above, starts[real], "right") - 1
            levels.append((np.diff(parents, prepend=0), place[labels[real]], sums[real]))
            above = starts
            if not len(starts):
                break
        return cls([words[i - 1] for i in np.flatnonzero(used).tolist()], levels)

    @classmethod
    def union(cls, automata: list[Automaton]) -> Automaton:
        """One automaton with all paths, in which the weights of common ones are summed."""
        words = sorted(set().union(*(a.words for a in automata)))
        place = {w: i for i, w in enumerate(words)}
        labels = [np.fromiter(map(place.__getitem__, a.words), np.int64, len(a.words)) for a in automata]
        states, levels = [np.zeros(1, np.int32) for _ in automata], []
        for depth in range(max(len(a.levels) for a in automata)):
            mine = [i for i, a in enumerate(automata) if depth < len(a.levels)]
            arcs = [automata[i].levels[depth] for i in mine]
            keys = np.concatenate([states[i][np.cumsum(steps, dtype=np.int64)] * np.int64(len(words)) + labels[i][label]
                                   for i, (steps, label, _) in zip(mine, arcs, strict=True)])
            order = np.argsort(keys, kind="stable")
            found = keys[order]
            first = np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]
            state = np.empty(len(keys), np.int32)
            state[order] = np.cumsum(first) - 1
            starts = np.flatnonzero(first)
            weights = np.concatenate([weight for _, _, weight in arcs])[order]
            sums = np.add.reduceat(weights, starts, dtype=np.int64) if len(starts) else weights
            parents, label = np.divmod(found[starts], max(1, len(words)))
            levels.append((np.diff(parents, prepend=0), label, sums))
            ends = np.cumsum([len(weight) for _, _, weight in arcs])[:-1]
            for i, own in zip(mine, np.split(state, ends), strict=True):
                states[i] = own
        return cls(words, levels)

    def dumps(self) -> bytes:
        """Compact bytes for the way to another task."""
        return pickle.dumps((self.words, self.levels))

    @classmethod
    def loads(cls, data: bytes) -> Automaton:
        """The automaton whose ``dumps`` gave these bytes."""
        return cls(*pickle.loads(data))

    def frequent(self, least: int) -> Iterator[tuple[tuple[bytes, ...], int]]:
        """Phrases of at least this weight, and those of the first and last path whatever their weight."""
        yield (), int(self.levels[0][2].sum(dtype=np.int64))
        above = {-1: ()}
        for depth, (steps, labels, weights) in enumerate(self.levels):
            if not len(weights):
                break
            keep = weights >= least
            keep[[0, -1]] = True
            phrases, parents = {}, np.cumsum(steps, dtype=np.int64)
            for i in np.flatnonzero(keep).tolist():
                prefix = above.get(int(parents[i]) if depth else -1)
                if prefix is not None:
                    phrases[i] = (*prefix, self.words[labels[i]])
                    yield phrases[i], int(weights[i])
            above = phrases


class PhraseCounter(dict):
    """Counts the phrases of texts until its automaton is full; maps words to numbers in order of appearance."""

    def __init__(self) -> None:
        super().__init__({END: 0})
        self.parts: list[np.ndarray] = []
        self.size = 0
        self.context: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def full_with(self, words: int) -> bool:
        """Whether so many further words might not fit."""
        return len(self) + words > MAX_LABELS or self.size > MAX_STARTS

    def add(self, words: list[bytes], context: int = 0) -> None:
        """Take in some words of one text; the last ``context`` of them only follow phrases, they start none."""
        self.parts += [np.fromiter(map(self.__getitem__, words), np.uint16, len(words)), np.zeros(1, np.uint16)]
        self.size += len(words) + 1
        self.context += range(self.size - 1 - context, self.size - 1)

    def pieces(self, bounds: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Automaton]]:
        """The automata of all ranges between ``bounds`` that have phrases, with the ranges' numbers."""
        words = sorted(self.keys() - {END})
        ranks = np.zeros(len(self), np.uint64)
        ranks[[self[w] for w in words]] = np.arange(1, len(words) + 1)
        label = np.concatenate([ranks[np.concatenate(self.parts)], np.zeros(ORDER - 1, np.uint64)])
        starts = label[:self.size] > 0
        starts[self.context] = False
        paths, goes_on = np.zeros(self.size, np.uint64), np.ones(self.size, bool)
        for i in range(ORDER):
            following = label[i:i + self.size]
            goes_on &= following > 0
            paths = paths << np.uint64(LABEL_BITS) | following * goes_on
        paths, weights = np.unique(paths[starts], return_counts=True)
        cuts = np.searchsorted(paths, np.array([_path_from(words, b) for b in bounds], np.uint64))
        edges = [0, *cuts.tolist(), len(paths)]
        for number, (first, last) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if first < last:
                yield number, Automaton.of_sorted(words, paths[first:last], weights[first:last])


def _path_from(words: list[bytes], bound: tuple[bytes, ...]) -> int:
    """The least path that is not before ``bound``."""
    path = 0
    for depth, word in enumerate(bound):
        at = bisect_left(words, word)
        path = path << LABEL_BITS | at + 1
        if at == len(words) or words[at] != word:
            return path << LABEL_BITS * (ORDER - 1 - depth)
    return path << LABEL_BITS * (ORDER - len(bound))


def _bounds(texts: DataFrame, range_chars: int) -> dict[str, list[tuple[bytes, ...]]]:
    """Phrases that cut the phrase order into ranges, each for about ``range_chars`` characters of text.

    They come from a sample of some 10 phrases a range, out of at most some
    20,000 texts. It only balances the ranges: no result depends on it.
    """
    size = texts.agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).first()
    ranges = (size["chars"] or 0) // range_chars + 1
    if ranges == 1:
        return {}
    share = min(1.0, 20_000 / size["n"])
    chance = min(1.0, 10 * ranges / (size["chars"] / 6 * share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = np.random.default_rng(0)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                words = piece_words(text.as_py())
                places = np.flatnonzero(pool.random(len(words)) < chance).tolist()
                found = [[*words[i:i + ORDER], END][:([*words[i:i + ORDER], END]).index(END)] for i in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.list_(pa.binary()))], ["lang", "phrase"])

    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    sample = sorted((r["lang"], tuple(map(bytes, r["phrase"]))) for r in texts.where(chosen).mapInArrow(
        run, "lang string, phrase array<binary>").toLocalIterator() if r["phrase"])
    bounds: dict[str, list[tuple[bytes, ...]]] = {}
    for lang, phrase in sorted(set(sample[10::10])):
        bounds.setdefault(lang, []).append(phrase)
    return bounds


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang",
                  range_chars: int = 12_000_000) -> DataFrame:
    """``lang, phrase, f``: every phrase of one to four words that occurs ``least`` times or more in a language.

    The empty phrase counts all words of the language, however few.
    """
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    bounds = _bounds(texts, range_chars)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            for number, automaton in counters.pop(lang).pieces(bounds.get(lang, [])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([number], pa.int32()), pa.array([automaton.dumps()])], ["lang", "range", "data"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                words = piece_words(text.as_py())
                for i in range(0, len(words), SEGMENT):
                    segment = words[i:i + SEGMENT + ORDER - 1]
                    if lang in counters and counters[lang].full_with(len(segment)):
                        yield from flush(lang)
                    counters.setdefault(lang, PhraseCounter()).add(segment, max(0, len(segment) - SEGMENT))
                if sum(c.size for c in counters.values()) > 2 * MAX_STARTS:
                    for other in list(counters):
                        yield from flush(other)
        for lang in list(counters):
            yield from flush(lang)

    def unite(table: pa.Table) -> pa.Table:
        automaton = Automaton.union([Automaton.loads(data.as_py()) for data in table.column("data")])
        found = list(automaton.frequent(least))
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(found), pa.string()),
                         "phrase": pa.array([b" ".join(words).decode("utf-8", "replace") for words, _ in found], pa.string()),
                         "f": pa.array([f for _, f in found], pa.int64())})

    pieces = texts.mapInArrow(build, "lang string, range int, data binary")
    united = pieces.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase string, f long")
    return united.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))


def _joined(words: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts seldom occur apart.

    Words stand between blanks; ``.,;:!?`` and line ends part the pieces that a
    phrase cannot leave. A phrase of two to four words that occurs ``a`` times
    (``least`` or more) is cut in two where its parts, occurring ``l`` and ``r`` times,
    bind least: ``score`` is 2,000,000 a / (l + r), rounded down, of that cut (the
    first of equal ones). A phrase is left out if a longer one holds it in
    ``covered_percent`` of its places or more. ``n`` counts all words of the language.
    Null texts are empty, null languages ``und``; repeated rows count as often as
    they occur. An empty table gives an empty result.
    """
    counts = stored(phrase_counts(docs, least, text_col, lang_col), "phrase-counts", lookup=True)
    phrases = counts.withColumn("w", F.split("phrase", " ")).withColumn("size", F.size("w")).where("size > 1")

    def frequency(phrase: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(name))

    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "w", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("w"), F.lit(1), F.col("k")).alias("first"),
                       _joined(F.col("w"), F.col("k") + 1, F.col("size")).alias("rest"))
    cuts = cuts.join(frequency("first", "l"), ["lang", "first"]).join(frequency("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("c"))
    inner = phrases.where("size > 2").select("lang", "f", "w", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("m"))
    inner = inner.select("lang", "f", "w", "m", F.explode(F.expr("sequence(1, size - m + 1)")).alias("i"))
    inner = inner.groupBy("lang", _joined(F.col("w"), F.col("i"), F.col("m")).alias("phrase")).agg(F.max("f").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(c.a as decimal(20,0)) * {covered_percent}")
    left = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered).select(
        "lang", "phrase", "c.a", "c.l", "c.r", "c.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts, so no task ranks all its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(frequency("empty", "n").where("empty = ''"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
