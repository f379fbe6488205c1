from collections import Counter
from itertools import product
from math import log10
from zlib import crc32

import numpy as np
import pytest

from dealmeter.llm.hmm import Chain, document_scores, first_chain, score_texts


def slow_base(rows):
    """By the definition: add-half word counts of the documents that are not held out."""
    read = lambda t: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None]
    out = lambda i: i is None or crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in rows if not out(i) for w in read(t))
    n, v = sum(counts.values()), len(counts)
    return {i: (out(i), len(read(t)), sum(counts[w] > 0 for w in read(t)), n,
                sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in read(t))) for i, t in rows}


def small_chain():
    return Chain(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([[0.5, 0.1], [0.2, 0.6], [0.3, 0.3]]))


def paths(chain, text):
    for states in product(range(2), repeat=len(text)):
        p = chain.start[states[0]] * chain.emits[text[0], states[0]]
        for a, b, c in zip(states, states[1:], text[1:], strict=False):
            p *= chain.moves[a, b] * chain.emits[c, b]
        yield states, p


def test_likelihood_and_counts_equal_the_sum_over_all_paths():
    chain, texts = small_chain(), [np.array(t) for t in ([0, 1, 2, 2, 1], [2], [1, 1, 0])]
    expected = [log10(sum(p for _, p in paths(chain, t))) for t in texts]
    assert chain.log10_likelihood(texts) == pytest.approx(expected)
    starts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for t in texts:
        total = sum(p for _, p in paths(chain, t))
        for states, p in paths(chain, t):
            starts[states[0]] += p / total
            for a, b in zip(states, states[1:], strict=False):
                moves[a, b] += p / total
            for c, s in zip(t, states, strict=True):
                emits[c, s] += p / total
    assert chain.expected_counts(texts) == pytest.approx(np.concatenate([starts, moves.ravel(), emits.ravel()]))


def test_long_texts_do_not_underflow():
    chain = first_chain(4, 50)
    found = chain.log10_likelihood([np.arange(20000) % 50])
    assert np.isfinite(found).all() and found[0] < -1000


def test_odd_rows(make_docs):
    rows = [(0, None), (1, ""), (2, "the The THE é É"), (3, "a b c " * 300), (4, "only\there"), (5, "the a"), (None, "x the")]
    got = score_texts(make_docs([(i, t, None, None) for i, t in rows]), states=2, rounds=2, own_classes=2, held_counts=3)
    got = {r.doc_id: r for r in got.collect()}
    for i, want in slow_base(rows).items():
        assert tuple(got[i])[1:6] == pytest.approx(want)
        assert np.isfinite(got[i].score) and got[i].score < 0
    assert score_texts(make_docs([]), rounds=1).count() == 0


def test_model_beats_word_counts_on_held_out_texts(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.01")
    rows = list(map(tuple, spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()))
    got = {r.doc_id: r for r in document_scores(spark, data).collect()}
    for i, want in slow_base(rows).items():
        assert tuple(got[i])[1:6] == pytest.approx(want)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.98 * sum(r.base_score for r in held)
