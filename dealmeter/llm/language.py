"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after the three
before it. All models share sorted arrays of the letter groups seen, so a whole
text is looked up at once. The language whose model needs the fewest bits per
character wins; a text that needs far more than that language's labelled texts
do is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.words import row_key, stored, without_rows

ORDER = 4
BITS = 16  # a letter takes so many bits of a group's key; rarer scripts beyond them share keys
DISCOUNT = 0.75
SLICE = 1 << 20
PASSAGE = 128
TOGETHER = 16  # languages in common arrays
UNSEEN = 0.75 * BITS  # bits per character that only a text of mostly unseen letters needs
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Code of each character of the basic plane: itself for a letter, 0 for all else."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(1 << BITS)], dtype=np.uint64)


def letter_groups(text: str) -> np.ndarray:
    """Keys of every run of four characters in lower case; what is no letter counts as one gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    beyond = codes >= 1 << BITS
    letters = _letters()[codes & (1 << BITS) - 1]
    if beyond.any():
        letters[beyond] = [ord(chr(c)) & (1 << BITS) - 1 if chr(c).isalpha() else 0 for c in codes[beyond]]
    letters = np.concatenate([np.zeros(ORDER - 1, np.uint64), letters, np.zeros(1, np.uint64)])
    keep = np.ones(len(letters), bool)
    keep[ORDER - 1:] = (letters[ORDER - 1:] > 0) | (letters[ORDER - 2:-1] > 0)
    letters = letters[keep]
    keys = np.zeros(max(0, len(letters) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        keys = keys << np.uint64(BITS) | letters[i:i + len(keys)]
    return keys


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    out = np.zeros((len(found), values.shape[1]))
    np.add.at(out, at, values)
    return found, out


class KneserNey:
    """Character models of several languages over common sorted key arrays."""

    def __init__(self, languages: list[str], keys: np.ndarray, counts: np.ndarray):
        """``counts[i, l]``: how often language ``l`` has the letter group ``keys[i]`` (sorted)."""
        self.languages = languages
        levels = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # a shorter group counts by the letters seen before it
            above, seen = levels[-1]
            levels.append(_sums(above & np.uint64((1 << BITS * order) - 1), (seen > 0).astype(float)))
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.floor = np.full(len(languages), 1 / (1 << BITS))
        for group, seen in reversed(levels):
            context, at = np.unique(group >> np.uint64(BITS), return_inverse=True)
            total, kinds = np.zeros((len(context), len(languages))), np.zeros((len(context), len(languages)))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            own = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[at]
            lower = np.exp(self.log_probabilities(group))
            self.tables.append((group, np.log(own + rest[at] * lower), context, np.log(rest)))

    def log_probabilities(self, keys: np.ndarray, order: int | None = None) -> np.ndarray:
        """Log probability of each group's last letter after the others: one column per language."""
        order = len(self.tables) if order is None else order
        if order == 0:
            return np.broadcast_to(np.log(self.floor), (len(keys), len(self.languages)))
        group, known, context, rest = self.tables[order - 1]
        keys = keys & np.uint64((1 << BITS * order) - 1)
        at = np.minimum(np.searchsorted(group, keys), len(group) - 1)
        out = known[at]
        missed = np.flatnonzero(group[at] != keys)
        if len(missed):
            before = keys[missed] >> np.uint64(BITS)
            place = np.minimum(np.searchsorted(context, before), len(context) - 1)
            left = np.where((context[place] == before)[:, None], rest[place], 0.0)
            out[missed] = left + self.log_probabilities(keys[missed], order - 1)
        return out


class Languages:
    """The models of any number of languages, some of them at a time in common arrays.

    A letter group takes up a place only for the few languages that share its
    arrays, so memory grows with the letter groups that each language has.
    """

    def __init__(self, models: list[KneserNey]):
        self.models = models
        self.names = [name for model in models for name in model.languages]

    def bits(self, text: str | None) -> tuple[np.ndarray, float, int]:
        """Bits per character under each language and with the best one for each passage, and the number of characters.

        The number is 0 if there is no letter.
        """
        keys = letter_groups(text or "")
        total, mixed = np.zeros(len(self.names)), 0.0
        if not len(keys) or not (keys & np.uint64((1 << BITS) - 1)).any():
            return total, 0.0, 0
        for i in range(0, len(keys), SLICE):
            part = keys[i:i + SLICE]
            starts = np.arange(0, len(part), PASSAGE)
            passages = np.hstack([np.add.reduceat(model.log_probabilities(part), starts) for model in self.models])
            total += passages.sum(axis=0)
            mixed += float(passages.max(axis=1).sum())
        unit = -np.log(2) * len(keys)
        return total / unit, mixed / unit, len(keys)


def held_out(doc_id: Column) -> Column:
    """True for a third of documents, kept to measure accuracy, and for rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def train(rows: DataFrame) -> Languages | None:
    """Fit the models to ``lang, text`` rows; letter groups are counted where the rows are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.setdefault(lang, []).append(letter_groups(text))
            for lang, keys in texts.items():
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "k", "n"])

    counted = rows.select("lang", "text").mapInArrow(count, "lang string, k long, n long").groupBy("lang", "k").agg(
        F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return None
    counted = counted.sort_values("lang", kind="stable")
    languages, firsts = np.unique(counted["lang"].to_numpy(dtype=object), return_index=True)
    ends, models = [*firsts, len(counted)], []
    for i in range(0, len(languages), TOGETHER):
        some = languages[i:i + TOGETHER].tolist()
        own = counted.iloc[ends[i]:ends[i + len(some)]]
        keys, at = np.unique(own["k"].to_numpy().view(np.uint64), return_inverse=True)
        counts = np.zeros((len(keys), len(some)))
        counts[at, np.searchsorted(some, own["lang"])] = own["n"]
        models.append(KneserNey(some, keys, counts))
    return Languages(models)


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             sample_rows: int = 1000, evidence: int = 60, least_letters: int = 40, spread: float = 8.0,
             margin: float = 1.5, few_texts: int = 20, hold_out: bool = True) -> DataFrame:
    """Predict the language of every document from its whole text.

    With ``hold_out`` nothing is learned from the third of documents that is
    ``held_out``, whatever their language. Of the others, models learn from about
    ``sample_rows`` labelled texts per language, and from all of a language with
    fewer than ``few_texts``. The remaining labelled texts set the language's rejection limit: the median of
    their bits per character plus ``spread`` median deviations, but at least
    ``margin`` medians, as texts may hold names, keys and quotations. Without
    such texts only those in mostly unseen letters are rejected. Each passage
    counts by the language that suits it best, so that a text in several known
    languages stays. ``score`` is the share of the winner, weighing a text as if it had at most
    ``evidence`` characters. Null texts and texts without letters are ``und``
    with score 0 and rejected; texts under ``least_letters`` characters are too
    short to reject. Without labelled rows everything is ``und``. ``key``
    identifies the row by id and text.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), row_key(docs, [id_col, text_col]).alias("key"),
                       docs[lang_col].alias("lang"), docs[text_col].alias("text"))
    rows = rows.withColumn("held_out", held_out(F.col("doc_id")) if hold_out else F.lit(False))
    labelled = F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.col("held_out")
    n = F.count_distinct(F.xxhash64("text"))
    share = F.when(n < few_texts, 1.0).otherwise(F.least(F.lit(0.5), sample_rows / n))
    shares = rows.where(labelled).groupBy("lang").agg(share.alias("share"))
    rows = rows.join(stored(shares, "language-shares", lookup=True), "lang", "left")
    fits = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000 < F.col("share")  # copies go together
    model = train(rows.where(labelled & fits).select("lang", "text").distinct())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(4):
                bits, mixed, n = model.bits(text.as_py()) if model else (None, 0.0, 0)
                if n:
                    best = int(bits.argmin())
                    share = 1 / np.exp2((bits[best] - bits) * min(n, evidence)).sum()
                    found.append((model.names[best], share, bits[best], mixed, n))
                else:
                    found.append((UNKNOWN, 0.0, None, None, 0))
            columns = list(zip(*found, strict=True)) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.int64())],
                ["doc_id", "key", "held_out", "sets_limit", "lang_pred", "score", "bits", "mixed", "n"])

    scored = stored(rows.select("doc_id", "key", "held_out", (labelled & ~fits).alias("sets_limit"), "text").mapInArrow(
        score, "doc_id long, key long, held_out boolean, sets_limit boolean, lang_pred string, score double, "
               "bits double, mixed double, n long"), "language-scores")
    limits = stored(_limits(scored.where(F.col("sets_limit") & (F.col("n") >= least_letters)), spread, margin),
                    "language-limits", lookup=True)
    limit = F.coalesce("most", F.lit(UNSEEN))
    rejected = (F.col("n") == 0) | (F.col("n") >= least_letters) & (F.col("mixed") > limit)
    return scored.join(limits, "lang_pred", "left").select(
        "doc_id", "key", "lang_pred", "score", "bits", rejected.alias("rejected"), "held_out")


def _limits(scored: DataFrame, spread: float, margin: float) -> DataFrame:
    """``lang_pred, most``: most bits per character a text may need; neither junk nor copies move medians much."""
    texts = scored.select("lang_pred", "mixed", "n").distinct()
    usual = texts.groupBy("lang_pred").agg(F.percentile_approx("mixed", 0.5, 10000).alias("bits"))
    usual = stored(usual, "language-limits", lookup=True)
    apart = F.percentile_approx(F.abs(F.col("mixed") - F.col("bits")), 0.5, 10000)
    most = F.greatest(F.col("bits") + spread * apart, margin * F.col("bits"))
    return texts.join(usual, "lang_pred").groupBy("lang_pred", "bits").agg(most.alias("most")).drop("bits")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents."""
    return identify(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "held_out", "lang_pred", "score", "bits", "rejected")


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in a language of the labelled rows."""
    return without_rows(docs, identify(docs, hold_out=False).where("rejected"), ["doc_id", "text"])
