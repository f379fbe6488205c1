import random
import re
from collections import Counter

import pytest

from dealmeter.llm import phrases
from dealmeter.llm.phrases import Automaton, PhraseCounter, collocations, document_collocations, phrase_counts, piece_words


def slow_counts(rows):
    """rows: (text, lang); occurrences of each phrase of up to four words per language, and of all words."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            own[""] += len(words)
            for n in range(1, 5):
                own.update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def slow_collocations(rows, least=30, top=2000):
    out = []
    for lang, f in slow_counts(rows).items():
        found = []
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        longest = {}
        for p, a in candidates.items():
            w = p.split(" ")
            for n in range(2, len(w)):
                for i in range(len(w) - n + 1):
                    part = " ".join(w[i:i + n])
                    longest[part] = max(a, longest.get(part, 0))
        for p, a in candidates.items():
            if 100 * longest.get(p, 0) >= 80 * a:
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((-score, -a, p.encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, f[""], -score)
                for i, (score, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_texts(n, seed=3):
    pool = random.Random(seed)
    words = [*"abcdefg", "É", "日本", "A", "\x01", "x\x00y", "-"]
    ends = [" "] * 12 + [". ", ",", "\n", "\t", "! ", "\x0b", "  "]
    return [("".join(pool.choice(words) + pool.choice(ends) for _ in range(pool.randint(0, 60))),
             pool.choice(["en", "en", "de", None, ""])) for _ in range(n)]


@pytest.mark.parametrize("range_chars", [300, 24_000_000])
def test_counts_do_not_depend_on_ranges_or_sizes(make_docs, monkeypatch, range_chars):
    monkeypatch.setattr(phrases, "SEGMENT", 16)  # tasks take these over with the functions they run
    rows = made_up_texts(300)
    docs = make_docs([(i, text, lang, None) for i, (text, lang) in enumerate(rows)])
    got = {(r.lang, r.phrase): r.f for r in phrase_counts(docs, 5, range_chars=range_chars).collect()}
    want = {(lang, p): n for lang, f in slow_counts(rows).items() for p, n in f.items() if n >= 5 or p == ""}
    assert got == {k: n for k, n in want.items()}


def test_automata_unite_whatever_was_cut():
    texts = [text.encode() for text, _ in made_up_texts(80, seed=5)]
    bounds = [(b"a",), (b"b", b"\x01"), (b"c", b"zz", b"a"), (b"d", b"d", b"d", b"d")]
    ranges = {}
    for text in texts:
        counter, words = PhraseCounter(), piece_words(text)
        for i in range(0, len(words), 7):
            counter.add(words[i:i + 10], max(0, len(words[i:i + 10]) - 7))
        if words:
            for number, automaton in counter.pieces(bounds):
                ranges.setdefault(number, []).append(Automaton.loads(automaton.dumps()))
    got = Counter()
    for number, automata in ranges.items():
        for words, weight in Automaton.union(automata).frequent(1):
            got[b" ".join(words).decode()] += weight
            inside = (number == 0 or words >= bounds[number - 1][:len(words)]) and (number == 4 or words <= bounds[number])
            assert inside or not words
    assert got == +slow_counts([(t.decode(), "x") for t in texts])["x"]


def test_collocations_equal_brute_force(make_docs):
    rows = [*made_up_texts(1500, seed=7), (None, "en"), ("", None), ("New York City " * 40, "en"), ("one " * 30_000, "long"),
            *[("of the United States. of them", "fr")] * 35, ("only rare words", "xx")]
    docs = make_docs([(i, text, lang, None) for i, (text, lang) in enumerate(rows)])
    assert sorted(map(tuple, collocations(docs).collect())) == slow_collocations(rows)
    assert sorted(map(tuple, collocations(docs, top=5).collect())) == slow_collocations(rows, top=5)
    assert collocations(make_docs([])).count() == 0


def test_whole_table(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, document_collocations(spark, data).collect())) == slow_collocations(map(tuple, docs))
