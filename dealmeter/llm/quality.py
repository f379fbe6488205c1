"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a short vector of statistics. For every language and source,
the minimum-covariance-determinant estimate finds the centre and covariance of
the most tightly lying majority of its texts: from each of several starts, it
keeps the texts nearest to the centre, estimates anew from them, and repeats;
the start that leads to the least determinant counts. Texts far from that
majority, measured by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.words import WORD, row_key, stored, without_rows

SYMBOLS = "#*$%&|<>"
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The statistics compared, each with the least spread that counts as a real difference.
FEATURES = {"word_length": 0.1, "symbols": 0.05, "dup_lines": 0.25, "repeats": 0.25, "capitals": 0.06, "marks": 0.06}
DIM = len(FEATURES)


@cache
def _capitals() -> np.ndarray:
    return np.array([chr(c).isupper() for c in range(1 << 16)])


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of eight words found at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(len(codes) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(keys)]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(keys, twice).astype(np.int64)
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:len(keys)] += starts
    edges[WINDOW:WINDOW + len(keys)] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The counts of ``COUNTS`` and the statistics of ``FEATURES`` for one whole text."""
    text = text or ""
    words = WORD.findall(text)
    n, joined = len(words), "".join(words)
    chars = len(joined)
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    dup_lines = len(lines) - len(Counter(lines))
    repeats = repeated_words(words)
    capitals = int(_capitals()[np.frombuffer(joined.encode("utf-16-le", "replace"), "<u2")].sum())
    marks = sum(map(joined.count, "!?;:=_~^@"))
    share = lambda x, of: (x / of) ** 0.5 if of else 0.0
    return (n, chars, symbols, dup_lines, repeats, np.log(chars / n) if n else 0.0, share(symbols, chars),
            share(dup_lines, len(lines)), share(repeats, n), share(capitals, chars), share(marks, chars))


def statistics(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``doc_id, key, grp, lang`` with counts and features, one row per input row."""
    names = ["doc_id", "key", "grp", "lang", *COUNTS, *FEATURES]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()] + [pa.int64()] * len(COUNTS) + [pa.float64()] * DIM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py()) for t in batch.column(4)]
            columns = zip(*found, strict=True) if found else [[]] * (len(COUNTS) + DIM)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *(pa.array(c, k) for c, k in zip(columns, kinds[4:], strict=True))], names)

    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        row_key(docs, [id_col, text_col, lang_col, source_col]).alias("key"),
        F.to_json(F.struct(docs[lang_col].alias("lang"), docs[source_col].alias("source"))).alias("grp"),
        F.concat(F.lit("all "), F.to_json(F.struct(docs[lang_col].alias("lang")))).alias("lang"), docs[text_col].alias("text"))
    fields = ["doc_id long", "key long", "grp string", "lang string", *(f"{c} long" for c in COUNTS),
              *(f"{c} double" for c in FEATURES)]
    return rows.mapInArrow(run, ", ".join(fields))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row to its group's ``center`` under ``inverse``."""
    away = [F.col(f) - F.col("center")[i] for i, f in enumerate(FEATURES)]
    terms = [away[i] * away[j] * F.col("inverse")[i * DIM + j] * (1 if i == j else 2)
             for i in range(DIM) for j in range(i, DIM)]
    return sum(terms[1:], terms[0])


def _least_spread() -> np.ndarray:
    return np.diag(np.square(list(FEATURES.values())))


ESTIMATE = "grp string, start int, n long, center array<double>, covariance array<double>, inverse array<double>, size double"


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and covariance of the rows of each group and start, and the logarithm of the determinant as ``size``."""
    names = list(FEATURES)
    pairs = [(i, j) for i in range(DIM) for j in range(i, DIM)]
    sums = rows.groupBy("grp", "start").agg(
        F.count("*").alias("n"), F.array(*[F.avg(f) for f in names]).alias("center"),
        F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).alias("covariance"))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            matrices = np.zeros((len(frame), DIM, DIM))
            for matrix, values in zip(matrices, frame["covariance"], strict=True):
                for (i, j), v in zip(pairs, values, strict=True):
                    matrix[i, j] = matrix[j, i] = v
            spread = matrices + _least_spread()
            yield frame.assign(covariance=list(matrices.reshape(len(frame), -1)), size=np.linalg.slogdet(spread)[1],
                               inverse=list(np.linalg.inv(spread).reshape(len(frame), -1)))

    return sums.mapInPandas(invert, ESTIMATE)


def majorities(rows: DataFrame, core: float, steps: int, starts: int) -> DataFrame:
    """The most tightly lying ``core`` share of each ``grp``: its mean, covariance and number of rows.

    The search starts from the medians and from ``starts - 1`` texts picked by
    hash. Two steps are made from each; the one whose covariance then has the
    least determinant goes on.
    """
    texts = [F.max_by(F.array(*FEATURES), F.xxhash64("key", F.lit(i))) for i in range(1, starts)]
    medians = F.array(*[F.percentile_approx(f, 0.5, 1000) for f in FEATURES])
    centers = rows.groupBy("grp").agg(F.array(medians, *texts).alias("centers"))
    model = stored(centers.select("grp", F.posexplode("centers").alias("start", "center")).withColumn(
        "inverse", F.array(*map(F.lit, np.linalg.inv(_least_spread()).reshape(-1).tolist()))), "quality-model", lookup=True)
    for step in range(steps):
        near = rows.join(model.select("grp", "start", "center", "inverse"), "grp").withColumn("distance", _distance())
        limits = stored(near.groupBy("grp", "start").agg(F.percentile_approx("distance", core, 1000).alias("limit")),
                        "quality-limits", lookup=True)
        found = _estimates(near.join(limits, ["grp", "start"]).where("distance <= limit"))
        if step == min(1, steps - 1):
            least = F.min_by(F.struct(*found.columns[1:]), F.struct("size", "start"))
            found = found.groupBy("grp").agg(least.alias("best")).select("grp", "best.*")
        model = stored(found, "quality-model", lookup=True)
    return model


def _with_language(sources: DataFrame, model: DataFrame, weight: float) -> DataFrame:
    """``grp, center, inverse`` of each source, as if ``weight`` typical texts of its language were among its own."""
    own = model.select("grp", "n", "center", "covariance")
    whole = model.select(F.col("grp").alias("lang"), F.col("center").alias("lang_center"),
                         F.col("covariance").alias("lang_covariance"))

    def mix(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centers, inverses = [], []
            for row in frame.itertuples():
                share = row.n / (row.n + weight)
                apart = row.center - row.lang_center
                matrix = share * row.covariance + (1 - share) * row.lang_covariance
                matrix = matrix.reshape(DIM, DIM) + share * (1 - share) * np.outer(apart, apart)
                centers.append(row.lang_center + share * apart)
                inverses.append(np.linalg.inv(matrix + _least_spread()).reshape(-1))
            yield pd.DataFrame({"grp": frame["grp"], "center": centers, "inverse": inverses})

    return sources.join(own, "grp").join(whole, "lang").mapInPandas(
        mix, "grp string, center array<double>, inverse array<double>")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source", core: float = 0.7, steps: int = 4, max_distance: float = 5.0,
          starts: int = 4, language_weight: float = 60.0) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows.
    ``kept`` is false for these and for texts further than ``max_distance``
    from the ``core`` majority of their language and source. A source is
    judged as if ``language_weight`` typical texts of its language were among
    its own, so one with few texts follows its language and a large one
    itself. A null text has no words; null languages and sources are groups
    of their own; repeated rows get equal verdicts; ``key`` identifies the row.
    """
    rows = stored(statistics(docs, id_col, text_col, lang_col, source_col).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))),
        "quality-statistics")
    judged = rows.where(~F.col("base_failed"))
    levels = judged.select("key", *FEATURES, F.explode(F.array("grp", "lang")).alias("grp"))
    model = _with_language(judged.select("grp", "lang").distinct(), majorities(levels, core, steps, starts), language_weight)
    return rows.join(stored(model, "quality-model", lookup=True), "grp", "left").withColumn(
        "distance", F.sqrt(F.greatest(_distance(), F.lit(0.0)))).select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))).alias("kept"),
        "distance", "key")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of all documents."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("key")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that the quality rules keep."""
    return without_rows(docs, judge(docs).where(~F.col("kept")), ["doc_id", "text", "lang", "source"])
