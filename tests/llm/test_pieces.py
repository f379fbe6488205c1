import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmeter.llm.pieces import BLANK, PieceEncoder, document_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def slow_score(encoder, text):
    """Best score over all segmentations of the whole text, character by character."""
    text = BLANK + text.replace(" ", BLANK)
    best = [0.0] + [-1e300] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + encoder.byte_score
        for start in range(max(0, end - 20), end):
            value = encoder.automaton.get(text[start:end], None)
            if value:
                best[end] = max(best[end], best[start] + value[1])
    return best[-1]


def test_best_path_and_round_trip(model):
    encoder = PieceEncoder(model, ranked=True, max_chars=500)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("the aniro  \n\té中🙂ß"), min_size=1, max_size=40))
    def check(text):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert encoder.decode(ids) == text
        score, run = 0.0, b""
        for i in ids:  # the bytes of one character cost one byte score
            if i in encoder.byte_values:
                run += bytes([encoder.byte_values[i]])
                score += encoder.byte_score * (encoder.byte_values[i] & 0xC0 != 0x80)
            else:
                score += encoder.automaton.get(encoder.pieces[i])[1]
        assert score == pytest.approx(slow_score(encoder, text))

    check()


def test_odd_rows(model, make_docs):
    docs = make_docs([(1, None, None, None), (2, "", None, None), (None, "no id", None, None), (3, "x" * 9000, None, None)])
    rows = {r.doc_id: r for r in encode_pieces(docs, model, ranked=True).collect()}
    assert all(r.decoded for r in rows.values()) and rows[1].ids == rows[2].ids == [] and rows[3].n_tokens > 0
    assert encode_pieces(make_docs([]), model, ranked=True).count() == 0


def test_whole_table(spark, small_dir):
    rows = document_pieces(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(r.decoded and r.n_tokens == len(r.ids) for r in rows)
