import numpy as np
import pandas as pd
import pytest

from dealmeter.llm.embeddings import BLOCK_ROWS, _counted_here, embedding_near_duplicates, link_vectors


def slow(rows, least=0.98):
    """Links by comparing every pair; components by spreading the least id."""
    sound = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and
             all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {i: [] for i in range(len(rows))}
    for label in {rows[i][2] for i in sound}:
        for size in {len(rows[i][1]) for i in sound}:
            own = [i for i in sound if rows[i][2] == label and len(rows[i][1]) == size]
            if own:
                m = np.array([rows[i][1] for i in own], float)
                m /= np.linalg.norm(m, axis=1, keepdims=True)
                for a, b in zip(*np.nonzero(m @ m.T >= least), strict=True):
                    if a != b:
                        links[own[a]].append(own[b])
    group = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            least_id = min([group[i], *(group[j] for j in near)])
            if least_id < group[i]:
                group[i], changed = least_id, True
    return {rows[i][0]: (len(links[i]), group[i]) for i in links}


def check(got, want, recall):
    found, all_links = sum(r.n_links for r in got), sum(n for n, _ in want.values())
    assert len(got) == len(want) and all(r.n_links <= want[r.vec_id][0] for r in got)
    assert found >= recall * all_links
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert sum(r.component_id == want[r.vec_id][1] for r in got) >= recall * len(want)


def test_odd_vectors_and_a_full_bucket(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 48))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 30] + rng.normal(size=48) * s).tolist(), i % 3) for i, s in
             enumerate(np.repeat([0.05, 0.12, 0.2, 0.3], 60))]
    rows += [(1000 + i, (base[0] + rng.normal(size=48) * 0.02).tolist(), 9) for i in range(BLOCK_ROWS + 300)]
    rows += [(5000, None, 1), (5001, [0.0] * 48, 1), (5002, [float("nan")] * 48, 1), (5003, [1.0, None], 1), (5004, [], 1),
             (5005, base[0].tolist(), None), (5006, (base[0] * 1e30).tolist(), 0), (5007, base[0].tolist(), 0),
             (5008, [1.0, 0.0], 1), (5009, [2.0, 0.0], 1), (5010, [float("inf")] * 48, 1)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    check(got, slow(rows), 0.97)


def test_a_pair_counts_in_one_bucket_even_if_both_only_probe_it():
    codes = [[1, 5, 7, 1, 2, 3], [2, 7, 5, 3, 4, 1]]  # two tables of a home and two probed buckets
    counted = []
    for table, bucket in ((0, 5), (0, 7), (1, 1), (1, 3)):
        cells = pd.DataFrame({"codes": codes, "table": table, "bucket": bucket})
        counted += _counted_here(cells, np.array([0]), np.array([1]), 2).tolist()
    assert counted == [True, False, False, False]
    cells = pd.DataFrame({"codes": [[1, 5, 7], [2, 5, 8]], "table": 0, "bucket": 5})
    assert _counted_here(cells, np.array([0]), np.array([1]), 1).all()


@pytest.mark.parametrize("size", [64, 768])
def test_pairs_just_above_and_below_the_limit(spark, size):
    rng = np.random.default_rng(size)
    rows, want = [], {}
    for i in range(400):
        a, b = np.linalg.qr(rng.normal(size=(size, 2)))[0].T
        cosine = 0.9805 if i % 2 else 0.9795
        rows += [(2 * i, (a * 3).tolist(), 0), (2 * i + 1, (cosine * a + np.sqrt(1 - cosine ** 2) * b).tolist(), 0)]
        want |= {2 * i: (i % 2, 2 * i), 2 * i + 1: (i % 2, 2 * i + 1 - i % 2)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    check(link_vectors(table, hashes=3).collect(), want, 0.97)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table(spark, small_dir, folder):
    data = small_dir.replace("sf0.001", folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    check(embedding_near_duplicates(spark, data).collect(), slow(rows), 0.97)
