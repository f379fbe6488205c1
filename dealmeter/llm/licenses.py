"""Licence notices in documents, found with a suffix automaton of licence texts.

The automaton holds every run of words of all templates at once. Reading a
document word by word gives its matching statistics: at each word, the longest
run ending there that some template contains. Long matches that follow each
other in document and template are chained into spans; a template whose words
are mostly covered by one span labels the document. Sibling licences differ in
a few words only, so a span must hold the template's name and version unbroken,
and of overlapping spans the one that covers most words counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.licence_texts import TEXTS
from dealmeter.llm.words import ascii_lower

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

# Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Names and versions that tell a licence from its siblings.
DISTINCT = re.compile(r"\b(?:v(?:ersion)? \d(?: \d)?|gnu (?:lesser |library |affero )?general public license"
                      r"|(?:attribution|by)(?: (?:noncommercial|nc|sharealike|sa|noderivatives|noderivs|nd))* \d \d)\b")

GNU = {"gpl-2.0": ("General", "2"), "gpl-3.0": ("General", "3"), "lgpl-2.0": ("Library General", "2"),
       "lgpl-2.1": ("Lesser General", "2.1"), "lgpl-3.0": ("Lesser General", "3"), "agpl-3.0": ("Affero General", "3")}
CREATIVE_COMMONS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
                    "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}

# Public licence notices and texts: label and text.
NOTICES = [
    ("mit-notice", "Released under the MIT License."),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                   "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    *((label, text) for label, (name, version) in GNU.items() for text in (
        f"GNU {name} Public License, version {version}",
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as "
        f"published by the Free Software Foundation, either version {version} of the License",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as "
        f"published by the Free Software Foundation; version {version}")),
    *((f"cc-{short}-{version}", text) for short, name in CREATIVE_COMMONS.items()
      for version, region in (("4.0", "International"), ("3.0", "Unported")) for text in (
        f"Creative Commons {name} {version} {region} License",
        f"This work is licensed under a Creative Commons {name} {version} {region} License",
        f"Licensed under CC {short.upper()} {version}.")),
    *TEXTS,
]


class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], least_match: int = 3,
                 coverage: float = 0.8, gap: int = 5):
        self.phrases, self.least_match, self.coverage, self.gap = phrases, least_match, coverage, gap
        self.labels = [label for label, _ in notices]
        templates = [WORD.findall(ascii_lower(text)) for _, text in notices]
        self.sizes = [len(t) for t in templates]
        self.distinct = [{f" {name} " for name in DISTINCT.findall(" ".join(t))} for t in templates]
        self.codes: dict[str, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]
        marks: dict[int, list[tuple[str, int]]] = {}
        named = [p.split() for p in phrases]
        for k, words in enumerate(templates + named):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, self.codes.setdefault(word, len(self.codes) + 1))
                ends.extend([] for _ in range(len(self.next) - len(ends)))
                if k < len(templates):
                    ends[last].append((k, i + 1))
            if k >= len(templates):
                marks.setdefault(last, []).append((" ".join(words), len(words)))
        self.pairs = np.zeros((len(self.codes) + 1,) * 2, bool)  # words that follow each other in some template
        for words in templates + named:
            self.pairs[[self.codes[w] for w in words[:-1]], [self.codes[w] for w in words[1:]]] = True
        self.marks = [marks.get(s, []) for s in range(len(self.next))]
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for s in reversed(order):  # a shorter run ends wherever the longer ones with that suffix do
            ends[self.link[s]] = sorted({*ends[self.link[s]], *ends[s]})
        self.runs: list[list[tuple[int, int, int]]] = [[] for _ in self.next]
        for s in order:  # a template may hold only a shorter end of the run
            if self.length[s] >= least_match:
                own = set(ends[s])
                self.runs[s] = [(*e, self.length[s]) for e in ends[s]] + [
                    r for r in self.runs[self.link[s]] if r[:2] not in own]
        for s in order:  # a phrase that ends a run's suffix ends the run
            self.marks[s] = self.marks[s] + self.marks[self.link[s]]

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            known = self.next[last][code]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code)
        state = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][code]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, code)
        return state

    def _add(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, code: int) -> int:
        """Give the shorter runs of a state one of their own."""
        known = self.next[last][code]
        state = self._add(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = state
        while last >= 0 and self.next[last].get(code) == known:
            self.next[last][code] = state
            last = self.link[last]
        return state

    def matches(self, codes: list[int], start: int) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: end word, state and length of the longest run ending at each word."""
        state = length = 0
        for at, code in enumerate(codes, start + 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.next[state]:
                state, length = self.next[state][code], length + 1
            yield at, state, length

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Number of words, places of phrases, and spans (first word, end, label, share of the template)."""
        words = WORD.findall(ascii_lower(text or ""))
        codes = np.fromiter((self.codes.get(w, 0) for w in words), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], self.pairs[codes[:-1], codes[1:]], [0]]).astype(np.int8)))
        places: list[tuple[int, str]] = []
        found: list[tuple[int, float, int, int, str]] = []
        open_spans: dict[int, list[int]] = {}  # template: first word, end, end in the template, words covered

        def close(template: int) -> None:
            first, end, _, covered = open_spans.pop(template)
            if covered >= self.coverage * self.sizes[template]:
                said = f" {' '.join(words[first:end])} "
                if all(name in said for name in self.distinct[template]):
                    found.append((covered, covered / self.sizes[template], first, end, self.labels[template]))

        def chain(end: int, state: int, longest: int) -> None:
            for template, stop, most in self.runs[state]:
                length = min(longest, most)
                begin = stop - length
                if template in open_spans:
                    span = open_spans[template]
                    fresh = min(stop - max(begin, span[2]), end - max(end - length, span[1]))
                    follows = (fresh > 0 and stop > span[2]
                               and end - length - span[1] <= max(self.gap, self.sizes[template] // 10))
                    if length <= span[3] + fresh * follows:  # else the match alone covers more than both together
                        if follows:
                            span[1:] = [end, stop, span[3] + fresh]
                            continue
                        if end - length < span[1]:
                            continue
                    close(template)
                open_spans[template] = [end - length, end, stop, length]

        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            for end, state, length in self.matches(codes[a:b + 1].tolist(), a):
                for phrase, size in self.marks[state]:
                    if size <= length:
                        places.append((end - size, phrase))
                if length >= self.least_match:
                    chain(end, state, length)
        for template in list(open_spans):
            close(template)
        spans: list[tuple[int, int, str, float]] = []
        for _, share, first, end, label in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
            if all(end <= s[0] or first >= s[1] for s in spans):
                spans.append((first, end, label, share))
        return len(words), places, sorted(spans)


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<first:long,end:long,label:string,share:double>>")


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every document, one row per input row.

    ``n_base``, ``first_word`` and ``last_word`` count and place the phrases;
    ``labels`` joins their labels with those of the notices in ``spans``.
    ``score`` is 1 for a phrase, else the largest share of a notice found, else
    0. Null and empty texts have no words and no labels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases, notices)
        kinds = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                           ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                           ("score", pa.float64()), ("spans", pa.list_(pa.struct(
                               [("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                                ("share", pa.float64())])))])
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n, places, spans = automaton.scan(text.as_py())
                starts, base = [p for p, _ in places], {phrases[p] for _, p in places}
                rows.append({
                    "n_words": n, "n_base": len(places), "first_word": min(starts, default=None),
                    "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {s[2] for s in spans})),
                    "score": 1.0 if places else max((s[3] for s in spans), default=0.0),
                    "spans": [dict(zip(("first", "end", "label", "share"), s, strict=True)) for s in spans]})
            found = pa.RecordBatch.from_pylist(rows, kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["doc_id", *kinds.names])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, RESULT)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
