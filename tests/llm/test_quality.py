import random
import re
from collections import Counter

import numpy as np

from dealmeter.llm.quality import FEATURES, document_quality, good_documents, judge, text_statistics


def slow(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_odd_rows(make_docs):
    rows = [(1, None), (2, ""), (3, " \n\n "), (4, "a b c d e f g h " * 2), (5, "x y z " * 9), (6, "One line.\nOne line.\n\n" * 12),
            (7, "#*$%&|<>" * 5), (8, "é中🙂 ß " * 30), (None, "no id"), (4, "a b c d e f g h " * 2)]
    docs = make_docs([(i, t, None if i == 2 else "en", None) for i, t in rows])
    got = {r.doc_id: r for r in judge(docs).collect()}
    for i, text in rows:
        assert tuple(got[i])[1:7] == slow(text)
        assert not (got[i].kept and got[i].base_failed)
    assert good_documents(docs).columns == docs.columns
    assert judge(make_docs([])).count() == 0


def test_counts_and_verdicts_of_a_table(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.01")
    texts = dict(map(tuple, spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()))
    good = dict(map(tuple, spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality").collect()))
    got = document_quality(spark, data).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: slow(t) for i, t in texts.items()}
    judged = [r for r in got if not r.base_failed and r.doc_id in good]
    clean, junk = ([r.kept for r in judged if good[r.doc_id] == q] for q in (1, 0))
    assert sum(clean) >= 0.99 * len(clean) and sum(junk) <= 0.1 * len(junk)


def made_up_text(rng, odd=False):
    """Invented words; odd texts shout and are full of symbols."""
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 90))]
    words = [w.capitalize() if rng.random() < 0.1 else w for w in words]
    return " ".join(w.upper() + "$#&" if odd and rng.random() < 0.7 else w for w in words)


def tightest(points, core=0.7, tries=60):
    """Mean and covariance of the majority with the least determinant, from many starts that are followed to their end."""
    rng, floor, best = np.random.default_rng(3), np.diag(np.square(list(FEATURES.values()))), None
    for _ in range(tries):
        chosen = points[rng.choice(len(points), min(len(points), 7), replace=False)]
        for _ in range(30):
            away = points - chosen.mean(axis=0)
            far = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(chosen.T, bias=True) + floor), away)
            chosen = points[far <= np.sort(far)[int(np.ceil(core * len(points))) - 1]]
        covariance = np.cov(chosen.T, bias=True)
        size = np.linalg.det(covariance + floor)
        if best is None or size < best[0]:
            best = size, chosen.mean(axis=0), covariance, len(chosen)
    return best[1:]


def test_verdicts_agree_with_an_exhaustive_search_for_the_tightest_majority(make_docs):
    rng = random.Random(5)
    sizes = {"large": 200, "middle": 60, "small": 6}
    rows = [(1000 * k + i, made_up_text(rng, odd=i % 5 == 4), "en", source)
            for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    points = {i: np.array(text_statistics(text)[5:]) for i, text, _, _ in rows}
    floor = np.diag(np.square(list(FEATURES.values())))
    center, covariance, _ = tightest(np.array(list(points.values())))
    got = {r.doc_id: r for r in judge(make_docs(rows)).collect()}
    for source in sizes:
        own = [i for i, _, _, s in rows if s == source]
        mean, spread, n = tightest(np.array([points[i] for i in own]))
        share = n / (n + 60)
        apart = mean - center
        mixed = share * spread + (1 - share) * covariance + share * (1 - share) * np.outer(apart, apart) + floor
        for i in own:
            away = points[i] - center - share * apart
            distance = np.sqrt(away @ np.linalg.inv(mixed) @ away)
            assert abs(got[i].distance - distance) <= 0.15 * distance + 0.2
            assert got[i].kept == (distance <= 5) == (i % 1000 % 5 != 4)


def test_one_more_text_hardly_moves_a_source(make_docs):
    rng = random.Random(6)
    other = [(i, made_up_text(rng), "en", "web") for i in range(150)]
    source = [(1000 + i, made_up_text(rng, odd=i % 6 == 5), "en", "forum") for i in range(60)]
    before, after = ({r.doc_id: r for r in judge(make_docs(other + source[:n])).collect()} for n in (59, 60))
    assert all(after[i].kept == r.kept for i, r in before.items())
    assert all(abs(after[i].distance - r.distance) <= 0.1 * r.distance + 0.1 for i, r in before.items())
