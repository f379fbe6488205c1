import re

from dealmeter.llm import licence_texts
from dealmeter.llm.licenses import NOTICES, PHRASES, LicenceAutomaton, document_licences, scan_licences


def slow(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, p) for p in PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({PHRASES[p] for _, p in places})))


TEXTS = [None, "", "MIT-License; the mit  LICENSE and CC-BY cc by by", "cc cc by mit mit license apache license license",
         "the gnu general gnu general public license", "Licensed under CC BY-NC 4.0.", "é cc by中 cc by", "license " * 50,
         *(text for _, text in NOTICES)]


def test_phrases_equal_brute_force(make_docs):
    rows = scan_licences(make_docs([(i, t, None, None) for i, t in enumerate(TEXTS)])).collect()
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == slow(TEXTS[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert len(rows) == len(TEXTS)


def test_empty_table_and_a_very_long_text(make_docs):
    assert scan_licences(make_docs([])).count() == 0
    text = "lorem ipsum " * 200_000 + "under the MIT License"
    row = scan_licences(make_docs([(1, text, "en", "web")])).first()
    assert (row.n_words, row.n_base, row.first_word, row.base_labels) == (400_004, 1, 400_002, "mit")


def test_matching_statistics():
    automaton = LicenceAutomaton({"b c": "x"}, [("one", "a b a b c d"), ("two", "b a a d b")])
    runs = ["a b a b c d", "b a a d b", "b c"]
    words = "a b a a b c d b a b a b c c d a d b".split()
    for end, _, length in automaton.matches([automaton.codes[w] for w in words], 0):
        best = max(n for n in range(7) if any(f" {' '.join(words[end - n:end])} " in f" {r} " or n == 0 for r in runs))
        assert length == best


def test_changed_notices_are_found():
    automaton = LicenceAutomaton(PHRASES, NOTICES)
    for label, text in NOTICES:
        assert label in {s[2] for s in automaton.scan(f"Some words. {text} More of the words.")[2]}
    changed = NOTICES[1][1].replace("free of charge", "without charge")
    assert "mit-notice" in {s[2] for s in automaton.scan(changed)[2]}
    assert automaton.scan("you may use the software and the file in source form")[2] == []


def test_sibling_licences_are_told_apart():
    automaton = LicenceAutomaton(PHRASES, NOTICES)
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at "
              "your option) any later version.")
    texts = {
        "GNU General Public License, version 2": {"gpl-2.0"},
        "This work is licensed under the GNU General Public License, version 2": {"gpl-2.0"},
        "This work is licensed under the GNU General Public License, version 7": set(),
        header.format("General", 2): {"gpl-2.0"}, header.format("General", 3): {"gpl-3.0"},
        header.format("Lesser General", "2.1"): {"lgpl-2.1"}, header.format("Affero General", 3): {"agpl-3.0"},
        "under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc-4.0"},
        "under a Creative Commons Attribution 4.0 International License": {"cc-by-4.0"},
        "under a Creative Commons Attribution-Whatever 4.0 International License": set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"}, "Licensed under CC BY-SA 4.0.": {"cc-by-sa-4.0"},
    }
    assert {text: {s[2] for s in automaton.scan(text)[2]} for text in texts} == texts
    for label, text in NOTICES:
        assert {s[2] for s in automaton.scan(text)[2]} == {label}


def test_changed_copies_of_whole_texts_are_found():
    automaton = LicenceAutomaton(PHRASES, NOTICES)
    assert {"mit", "isc", "bsd-3-clause", "apache-2.0", "mpl-2.0", "epl-2.0", "unlicense", "cc0-1.0", "gpl-2.0",
            "gpl-3.0", "lgpl-2.1", "agpl-3.0"} <= {label for label, _ in licence_texts.TEXTS}
    for label, text in licence_texts.TEXTS:
        words = text.split()
        middle = len(words) * 2 // 3
        changed = " ".join(["Some words before."] + words[:middle] + ["changed", "here"] + words[middle + 1:] + ["And after."])
        assert label in {s[2] for s in automaton.scan(changed)[2]}, (label, changed)


def test_words_before_a_notice_do_not_hide_it():
    label, notice = next(n for n in NOTICES if n[1].startswith("you may not use this file"))
    spans = LicenceAutomaton({}, [(label, notice)]).scan(f'the Apache License, Version 2.0 (the "License"); {notice}')[2]
    assert spans == [(8, 29, label, 1.0)]


def test_whole_table(spark, small_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    rows = document_licences(spark, small_dir).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: slow(t) for i, t in texts.items()}
