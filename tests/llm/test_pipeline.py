import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, make_docs):
    # Made up for the test.
    pool = random.Random(3)
    words = "the a cat dog house ran home with them slept and then old warm hours in on day night tree river was not".split()
    rows = [(i, " ".join(pool.choices(words, k=90)), "en", "web") for i in range(60)]
    rows += [(100, rows[3][1], "en", "web"), (101, rows[3][1], "en", "web"), (102, None, "en", None),
             (103, "spam " * 50, "en", "web"), (104, "щю " * 300, None, "web"), (None, rows[5][1] + " once", "en", "web")]
    docs = make_docs(rows)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    left = sorted((r.doc_id for r in kept.collect()), key=str)
    assert {100, 101, 102, 103, 104}.isdisjoint(left)
    assert len(left) == len(set(left)) >= 55
    assert corpus_pipeline.STAGES[-1][1](spark, make_docs([]), "").count() == 0


def test_whole_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert 0.5 * n < packed.select("doc_id").distinct().count() < n
