from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealmeter.llm.language import (
    KneserNey,
    document_languages,
    documents_in_known_languages,
    identify,
    letter_groups,
    train,
)


def test_probabilities_of_each_context_sum_to_one():
    texts = {"a": "abab abba baab", "b": "bcbc cbbc"}
    counted = {}
    for lang, text in texts.items():
        for key in letter_groups(text).tolist():
            counted.setdefault(key, {"a": 0, "b": 0})[lang] += 1
    keys = np.array(sorted(counted), np.uint64)
    model = KneserNey(["a", "b"], keys, np.array([[counted[k][x] for x in "ab"] for k in sorted(counted)], float))
    for context in ("aba", "bcb", "zzz", "\0ab"):
        high = sum((ord(c) << 16 * (3 - i)) for i, c in enumerate(context))
        every = np.arange(1 << 16, dtype=np.uint64) + np.uint64(high)
        assert np.allclose(np.exp(model.log_probabilities(every)).sum(axis=0), 1)


def test_odd_rows(make_docs):
    # Made up for the test.
    rows = [(i, "the cat and the dog ran with them", "en", None) for i in range(40)]
    rows += [(100 + i, "der hund und die katze sind nicht hier", "de", "s") for i in range(40)]
    rows += [(200, None, "en", None), (201, "", None, None), (202, "12 ## 🙂", "de", None), (203, "the dog", None, None),
             (204, "щ" * 500, None, None), (None, "die katze", None, None), (203, "the dog", None, None)]
    docs = make_docs(rows)
    got = {r.doc_id: r for r in identify(docs).collect()}
    assert [got[i].lang_pred for i in (200, 201, 202, 203, None)] == ["und", "und", "und", "en", "de"]
    assert got[204].rejected and not got[203].rejected and all(0 <= r.score <= 1 for r in got.values())
    left = documents_in_known_languages(docs)
    assert left.columns == docs.columns
    assert left.count() == len(rows) - 4
    assert identify(make_docs([])).count() == 0
    assert {r.lang_pred for r in identify(make_docs([(1, "no label", None, None)])).collect()} == {"und"}


def test_held_out_accuracy(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.01")
    truth = dict(map(tuple, spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang").collect()))
    got = [r for r in document_languages(spark, data).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in got) >= 0.99 * len(got)
    assert sum(r.rejected for r in got) <= 0.002 * len(got)


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_a_language_without_labels_is_rejected(spark, small_dir, unknown):
    docs = spark.read.parquet(f"{small_dir.replace('sf0.001', 'sf0.01')}/documents.parquet").where("length(text) >= 100")
    truth = dict(map(tuple, docs.select("doc_id", "lang").collect()))
    got = identify(docs.withColumn("lang", F.when(F.col("lang") != unknown, F.col("lang")))).collect()
    foreign = [r.rejected for r in got if truth[r.doc_id] == unknown]
    known = [r.rejected for r in got if truth[r.doc_id] not in (unknown, None)]
    assert sum(foreign) >= 0.95 * len(foreign)
    assert sum(known) <= 0.01 * len(known)


def test_held_out_documents_teach_nothing(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    apart = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    # Texts and labels of held-out documents replaced by invented ones.
    changed = docs.withColumn("text", F.when(apart, "zyx wvu tsr").otherwise(F.col("text"))).withColumn(
        "lang", F.when(apart, "invented").otherwise(F.col("lang")))
    truth = {r.doc_id: r.apart for r in docs.select("doc_id", apart.alias("apart")).collect()}
    before, after = ({r.doc_id: r for r in identify(d).collect()} for d in (docs, changed))
    assert {i: r.held_out for i, r in before.items()} == truth
    assert all(before[i] == after[i] for i, out in truth.items() if not out)
    assert "invented" not in {r.lang_pred for r in after.values()}


def test_thousands_of_languages(make_docs):
    # Made up for the test: each language has a letter of its own.
    rows = [(i, f"{chr(0x4E00 + i)} ab " * 20, f"x{i}", None) for i in range(3000)]
    got = identify(make_docs(rows).repartition(8), hold_out=False).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang, _ in rows}


def slow_probability(texts, group):
    """Interpolated Kneser-Ney probability of the last letter of ``group`` after the others, from plain counts."""
    grams = [t[i:i + 4] for t in texts for i in range(len(t) - 3)]

    def count(order):  # a shorter group counts by the different letters seen before it
        return Counter(grams) if order == 4 else Counter(g[1:] for g in count(order + 1))

    if not group:
        return 1 / (1 << 16)
    seen = count(len(group))
    after = {g: n for g, n in seen.items() if g[:-1] == group[:-1]}
    lower = slow_probability(texts, group[1:])
    if not after:
        return lower
    total = sum(after.values())
    return max(seen[group] - 0.75, 0) / total + 0.75 * len(after) / total * lower


def test_scores_equal_plain_kneser_ney(make_docs):
    # Made up for the test; a gap of three stands before each text and one after it.
    known = {"a": "abba cab", "b": "bcd dcb"}
    model = train(make_docs([(i, t, lang, None) for i, (lang, t) in enumerate(known.items())]))
    for text in ("abc", "dab bcd", "cab"):
        padded = f"\0\0\0{text}\0".replace(" ", "\0")
        for lang, bits in zip(model.names, model.bits(text)[0], strict=True):
            taught = [f"\0\0\0{known[lang]}\0".replace(" ", "\0")]
            groups = [padded[i:i + 4] for i in range(len(padded) - 3)]
            want = -sum(log2(slow_probability(taught, g)) for g in groups) / len(groups)
            assert abs(bits - want) < 1e-9


def test_one_labelled_text_is_enough(make_docs):
    # Made up for the test.
    texts = {
        "el": ("ο σκύλος και η γάτα κοιμούνται στο μεγάλο σπίτι κοντά στο ποτάμι",
               "η γάτα και ο σκύλος πηγαίνουν μαζί στο ποτάμι και μετά στο σπίτι"),
        "he": ("הכלב והחתול ישנים בבית הגדול ליד הנהר כאשר יורד גשם חם בלילה",
               "החתול והכלב הולכים אל הנהר ואחר כך ישנים בבית כאשר יורד גשם"),
        "ru": ("собака и кошка спят в большом доме у реки пока идёт тёплый дождь",
               "кошка и собака идут к реке а потом спят дома под тёплым дождём"),
    }
    rows = [(i, f"the cat and dog number {i} ran home with them and then slept in the old house", "en", None) for i in range(90)]
    for first in (100, 200, 300):
        own = [(first + i, known, lang, None) for i, (lang, (known, _)) in enumerate(texts.items())]
        asked = {first + 50 + i: (lang, text) for i, (lang, (_, text)) in enumerate(texts.items())}
        got = {r.doc_id: r for r in identify(make_docs(
            rows + own + [(i, text, None, None) for i, (_, text) in asked.items()]), hold_out=False).collect()}
        assert {i: (got[i].lang_pred, got[i].rejected) for i in asked} == {i: (lang, False) for i, (lang, _) in asked.items()}
        assert not any(got[r[0]].held_out for r in own)
