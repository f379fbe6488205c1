import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dealmeter.llm.copies import document_copies, exact_duplicates


def slow_groups(rows):
    """rows: (id, text) with distinct ids; what ``document_copies`` returns, sorted."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc))
    out = []
    for content, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(content.encode()).hexdigest()
        out += [(doc, keep, len(members), doc == keep, digest) for _, doc in members]
    return sorted(out)


ROWS = [(9, "One text"), (3, "Onetext"), (4, "One\ttext"), (5, "one text"), (6, None), (7, ""), (8, " \n\r\x0b\x0c"),
        (10, "éa🙂 b"), (11, "é a🙂b"), (12, "a b"), (13, "ab"), (14, "x " * 50_000), (15, "x" * 50_000), (-2, "ba")]


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text) % 2, lambda text: F.lit("same")])
def test_bytes_decide_whatever_the_hash(make_docs, content_hash):
    docs = make_docs([(i, t, None, None) for i, t in ROWS])
    got = exact_duplicates(docs, content_hash=content_hash).drop("key").collect()
    assert sorted(map(tuple, got)) == slow_groups(ROWS)


def test_rows_without_an_id_and_repeated_rows(make_docs):
    rows = [(None, "a b c"), (2, "abc"), (2, "abc"), (None, "alone"), (None, "alone")]
    got = exact_duplicates(make_docs([(i, t, None, None) for i, t in rows])).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str) == sorted(
        [(None, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (None, None, 2, True), (None, None, 2, True)], key=str)
    assert exact_duplicates(make_docs([])).count() == 0


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_copies(spark, small_dir).collect())) == slow_groups(map(tuple, docs))
