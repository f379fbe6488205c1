import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dealmeter.llm.manifest import document_manifest, prove


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def slow_root(nodes, at):
    """Root over ``nodes`` and the siblings that the node ``at`` meets on its way there."""
    seen = []
    while len(nodes) > 1:
        run = at // 8 * 8
        seen.append((nodes[run:at], nodes[at + 1:run + 8]))
        nodes, at = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], seen


def slow_proofs(rows):
    """rows: (group, id, leaf, changed); what ``prove`` returns, without the copied nodes, sorted."""
    groups = {}
    for group, i, leaf, changed in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((i, leaf, changed))
    tops = [slow_root([leaf for _, leaf, _ in members], 0)[0] for members in groups.values()]
    out = []
    for g, (group, members) in enumerate(groups.items()):
        root, over = slow_root(tops, g)
        for at, (i, leaf, changed) in enumerate(members):
            _, own = slow_root([x for _, x, _ in members], at)
            node = changed or leaf
            for before, after in own + over:
                node = digest([*before, node, *after])
            out.append((group, i, leaf, tops[g], root, digest([x for b, a in own + over for x in b + a]), node))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_a_tree_built_in_one_piece(spark, levels):
    sizes = {None: 1, "": 8, "de": 9, "en": 600, "fr": 64, "é": 65, "Z": 2} | {f"x{i}": 1 for i in range(10)}
    rows = [(g, i * 3 - 20, digest([str(g), str(i)]), digest(["new", str(i)]) if i % 3 == 0 else None)
            for g, n in sizes.items() for i in range(n)]
    got = prove(spark.createDataFrame(rows, "group string, id long, leaf string, changed string"), levels)
    found = got.collect()
    assert sorted((tuple(r)[:-1] for r in found), key=str) == slow_proofs(rows)
    for r in found:  # a version has one node of its own for each level above its leaf
        assert (r.copied is None) == (r.folded_root == r.root)
        assert r.copied is None or r.copied[-1] == r.folded_root


def test_few_rows(spark):
    schema = "group string, id long, leaf string, changed string"
    assert prove(spark.createDataFrame([], schema)).count() == 0
    for rows in ([("a", 1, "x", None)], [("a", 1, "x", "y")], [(None, None, "x", None), (None, 2, "x", "y"), (None, 2, "x", "y")]):
        got = prove(spark.createDataFrame(rows, schema)).drop("copied").collect()
        assert sorted(map(tuple, got), key=str) == slow_proofs(rows)


def record(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def check_documents(docs, got):
    rows = []
    for r in docs:
        values = (r.doc_id, r.source, r.lang, r.n_chars, r.text)
        lower = None if r.text is None else "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r.text)
        tampered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        rows.append((r.lang, r.doc_id, record(values), record((*values[:-1], lower)) if tampered else None))
    want = [(i, leaf, sub, root, proof, folded, folded == root) for _, i, leaf, sub, root, proof, folded in slow_proofs(rows)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    check_documents(docs, document_manifest(spark, small_dir).collect())


def test_odd_documents(spark, make_docs, tmp_path):
    texts = [None, "", "UPPER É text", "lower only", "long " * 50_000, "🙂 Äb"]
    rows = [(i, texts[i % 6], ["en", None, "", "de"][i % 4], [None, "web"][i % 2]) for i in range(40)]
    docs = make_docs([*rows, (None, "No id", None, None), rows[3], rows[3]]).withColumn(
        "n_chars", F.when(F.col("doc_id") % 5 > 0, F.col("n_chars")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check_documents(docs.collect(), document_manifest(spark, str(tmp_path)).collect())
