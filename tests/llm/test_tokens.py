import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealmeter.llm.idfiles import BLOCK, decode_page, document_id_files, encode_page, read_id_files, write_id_files
from dealmeter.llm.packing import pack, pack_documents
from dealmeter.llm.tokens import BLANK_DROPPED, BYTE_LEVEL, ChunkEncoder, tokenizer_json

ODD = [None, "", " ", "  two  blanks ", "a\n\n\nb \n c\t\td", "It's I'LL don't", "x\x1cy \x1f z\x85w\xa0 v　u",
       "<|endoftext|> end", "a <|endoftext|>b<|endoftext|><|endoftext|> <|startoftext|>'s <|ENDOFTEXT|> <|endoftext", "é ́a ΑΣ ΑΣΑ İ", "中文 かな 🙂🙂 12345 ½", "word " * 3000, "x" * 5000]


def whole(file, special_ids=True):
    tokenizer = Tokenizer.from_str(tokenizer_json(file))
    if not special_ids:
        tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


KINDS = [("word_bpe_49k.json", BLANK_DROPPED), ("byte_bpe_50k.json", BYTE_LEVEL)]


@pytest.mark.parametrize(("file", "chunks"), KINDS)
def test_chunks_give_the_ids_of_the_whole_text(file, chunks):
    encoder, expected = ChunkEncoder(tokenizer_json(file), chunks, max_chars=200), whole(file)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(" 　 ab'sl .,\n\t\r\x1c\x85\xa0 é́Σσ1½!İ中"), max_size=30))
    def check(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text)

    check()
    for text in ODD:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text)


@pytest.mark.parametrize(("file", "chunks"), KINDS)
def test_special_tokens_as_ordinary_text(file, chunks):
    encoder, expected = ChunkEncoder(tokenizer_json(file), chunks, special_ids=False), whole(file, special_ids=False)
    for text in ODD:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=600), st.sampled_from([0.5, 0.98, 1.0]))
def test_pages_round_trip(ids, kept):
    page = encode_page(np.array(ids, dtype=np.uint32), kept)
    assert decode_page(page).tolist() == ids
    assert decode_page(page, 1, 2).tolist() == ids[BLOCK:2 * BLOCK]


def test_packing_covers_every_token_once(make_docs):
    docs = make_docs([(i, t, None, None) for i, t in enumerate(ODD)] + [(None, "no id", None, None)]).repartition(3)
    expected = whole("word_bpe_49k.json")
    rows = pack(docs, tokenizer_json("word_bpe_49k.json"), end_id=1, sequence_length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length == len(r.ids) // 4 and crc32(r.ids) == r.ids_crc32
        assert r.offset == sum(sequences[r.sequence_id])
        sequences[r.sequence_id].append(r.length)
        assert r.start == sum(len(p) // 4 for p in pieces[r.doc_id])
        pieces[r.doc_id].append(r.ids)
    for i, text in [*enumerate(ODD), (None, "no id")]:
        assert np.frombuffer(b"".join(pieces[i]), "<u4").tolist() == [*expected(text), 1]
    assert all(sum(sequences[s]) == 64 for s in range(len(sequences) - 1))


def test_id_files_read_back_in_order(spark, make_docs, tmp_path):
    docs = make_docs([(i * 7 % 12, t, None, None) for i, t in enumerate(ODD)] + [(3, "again", None, None)])
    expected = whole("byte_bpe_50k.json")
    write_id_files(docs.repartition(4), str(tmp_path / "ids"), tokenizer_json("byte_bpe_50k.json"), 0, page_ids=50)
    rows = sorted(read_id_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    want = sorted([(i * 7 % 12, t or "") for i, t in enumerate(ODD)] + [(3, "again")])
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [(i, [*expected(t), 0]) for i, t in want]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_empty_tables(spark, make_docs, tmp_path):
    assert pack(make_docs([]), tokenizer_json("word_bpe_49k.json"), end_id=1).count() == 0
    write_id_files(make_docs([]), str(tmp_path / "ids"), tokenizer_json("byte_bpe_50k.json"), 0)
    assert read_id_files(spark, str(tmp_path / "ids")).count() == 0


def test_whole_tables(spark, small_dir):
    assert "TOKENIZER_DIR" in os.environ
    texts = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    words, pieces = whole("word_bpe_49k.json"), whole("byte_bpe_50k.json")
    packed = {r.doc_id: r.doc_tokens for r in pack_documents(spark, small_dir).collect()}
    assert packed == {i: len(words(t)) + 1 for i, t in texts.items()}
    start = 0
    for r in sorted(document_id_files(spark, small_dir).collect()):
        ids = np.array([*pieces(texts[r.doc_id]), 0], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
