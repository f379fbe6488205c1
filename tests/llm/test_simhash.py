import random
import re

from xxhash import xxh64_intdigest

from dealmeter.llm.components import connected_components
from dealmeter.llm.simhash import document_near_duplicates, linked_fingerprints, near_duplicates, without_near_duplicates


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(items):
    """items: (id, fingerprint); returns the smallest id reachable, for each item in order."""
    group = list(range(len(items)))
    changed = True
    while changed:
        changed = False
        for i, (_, x) in enumerate(items):
            for j, (_, y) in enumerate(items):
                if (x ^ y).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    least = {}
    for g, (doc, _) in zip(group, items, strict=True):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return [least.get(g) for g in group]


def test_groups_equal_brute_force(make_docs):
    pool = random.Random(1)
    base = [" ".join(pool.choices("abcdefghij", k=400)) for _ in range(6)]
    rows = [(i * 3, t) for i, t in enumerate(base)]
    rows += [(100 + i, t.replace("a b", "a x", 1 + i % 2)) for i, t in enumerate(base * 3)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "One"), (204, "one"), (205, "two words"),
             (206, "é É ß 中文"), (7, base[0]), (7, base[0]), (None, base[1]), (None, "alone without id")]
    got = near_duplicates(make_docs([(i, t, None, None) for i, t in rows])).collect()
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    want = [(i, f"{f:016x}", c) for (i, f), c in zip(prints, slow_components(prints), strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_links_at_every_distance(spark):
    pool = random.Random(2)
    values = [pool.getrandbits(64) for _ in range(20)]
    values += [v ^ sum(1 << b for b in pool.sample(range(64), n)) for v in values for n in (1, 2, 3, 3, 4)]
    values = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    got = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long")).collect()
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert sorted(map(tuple, got)) == sorted(want)


def test_copies_at_anchors_are_not_broadcast(spark, capsys):
    bits = spark.range(2000).selectExpr("xxhash64(id) AS bits")  # few enough to be broadcast, but not their copies
    linked_fingerprints(bits).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_rows_of_all_documents_are_not_broadcast(make_docs, capsys):
    groups = near_duplicates(make_docs([(i, f"text {i}", None, None) for i in range(20)]))
    capsys.readouterr()
    groups.where("doc_id = component_id").explain()
    joins = re.findall(r"\w+Join", capsys.readouterr().out)
    assert joins[0] == "SortMergeJoin"  # the last to run, between all documents and their groups


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5), (500, 499)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {500: 499, 499: 499}
    assert got == want


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0


def test_whole_table(spark, small_dir):
    got = sorted(map(tuple, document_near_duplicates(spark, small_dir).collect()))
    docs = sorted(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    prints = [(i, slow_fingerprint(t)) for i, t in docs]
    assert got == [(i, f"{f:016x}", c) for (i, f), c in zip(prints, slow_components(prints), strict=True)]


def test_one_document_of_each_group_stays(make_docs):
    rows = [(5, "same text here ok", "en", None), (3, "Same text HERE ok", None, "s"), (4, "another one", "en", "s"),
            (4, "another one", "en", "s"), (6, None, None, None), (7, "", None, None), (None, "x", None, None)]
    docs = make_docs(rows)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [3, 4, 6, None]
