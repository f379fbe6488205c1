"""Encode texts into sentence pieces by the best path, and decode them again.

An Aho-Corasick automaton over all pieces reads a text once. At each character
it follows its output links to every piece ending there, and each piece relaxes
the best score reached so far (Viterbi).
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"  # stands for a space in pieces


class PieceEncoder(dict):
    """Best segmentation of texts; remembers the ids of chunks it has solved.

    A score of the vocabulary file is a log probability, or, with ``ranked``,
    minus the rank of a piece, which Zipf's law turns into one. Characters
    without a piece become byte pieces. No piece runs on from a word into the
    next blank, so texts are solved word by word without changing the best path.
    """

    def __init__(self, model: bytes, ranked: bool, max_chars: int = 8_000_000):
        super().__init__()
        processor = SentencePieceProcessor(model_proto=model)
        self.pieces = [processor.id_to_piece(i) for i in range(len(processor))]
        self.automaton = ahocorasick.Automaton()
        self.bytes = [0] * 256
        scores = []
        for i, piece in enumerate(self.pieces):
            if processor.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                score = -log(2 - processor.get_score(i)) if ranked else processor.get_score(i)
                scores.append(score)
                self.automaton.add_word(piece, (len(piece), score, i))
                if re.search(f"[^{BLANK}]{BLANK}", piece):
                    raise ValueError(f"piece {piece!r} spans two words")
        self.automaton.make_automaton()
        self.byte_score = min(scores) - 10
        self.split = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
        self.max_chars, self.chars = max_chars, 0
        self.texts = [piece.replace(BLANK, " ") for piece in self.pieces]
        self.byte_values = {i: b for b, i in enumerate(self.bytes)}

    def __missing__(self, chunk: str) -> bytes:
        best = [0.0] + [-1e300] * len(chunk)
        back: list[tuple[int, int]] = [(0, -1)] * (len(chunk) + 1)
        done = 0
        for end, (length, score, piece) in self.automaton.iter(chunk):
            while done < end:  # no later match can end before here
                done += 1
                self._bytes(chunk, done, best, back)
            reached = best[end + 1 - length] + score
            if reached > best[end + 1]:
                best[end + 1], back[end + 1] = reached, (length, piece)
        while done < len(chunk):
            done += 1
            self._bytes(chunk, done, best, back)
        ids, at = [], len(chunk)
        while at:
            length, piece = back[at]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(chunk[at - 1].encode())]
            at -= length
        self.chars += len(chunk)
        self[chunk] = found = array("I", ids[::-1]).tobytes()
        return found

    def _bytes(self, chunk: str, end: int, best: list[float], back: list[tuple[int, int]]) -> None:
        reached = best[end - 1] + self.byte_score
        if reached > best[end]:
            best[end], back[end] = reached, (1, -1)

    def encode(self, text: str | None) -> bytes:
        """Piece ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if self.chars > self.max_chars:
            self.clear()
            self.chars = 0
        return b"".join(map(self.__getitem__, self.split(BLANK + text.replace(" ", BLANK))))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids. The character that stands for a space in pieces comes back as a space."""
        if self.byte_values.keys().isdisjoint(ids):
            return "".join(map(self.texts.__getitem__, ids))[1:]
        raw = b"".join(bytes([self.byte_values[i]]) if i in self.byte_values else self.texts[i].encode() for i in ids)
        return raw.decode(errors="replace")[1:]


def encode_pieces(docs: DataFrame, model: bytes, ranked: bool, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, decoded``: whole texts as piece ids, one row per input row.

    ``decoded`` tells whether the ids give back the text. Null and empty texts
    have no ids.
    """
    encoders: list[PieceEncoder] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders[:] = encoders or [PieceEncoder(model, ranked)]
        for batch in batches:
            for start in range(0, len(batch), 500):
                texts = batch.column(1)[start:start + 500].to_pylist()
                found = [np.frombuffer(encoders[0].encode(t), "<u4").astype(np.int32) for t in texts]
                sizes = [len(x) for x in found]
                same = [encoders[0].decode(x.tolist()) == (t or "") for x, t in zip(found, texts, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), np.concatenate(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:start + 500], pa.array(sizes, pa.int64()), lists, pa.array(same)],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, n_tokens long, ids array<int>, decoded boolean")


def document_pieces(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All documents as sentence pieces of the 32k vocabulary, whose scores are merge ranks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model, ranked=True)
