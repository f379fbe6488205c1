"""Whole-text tokenizing inside Spark tasks, and offsets over all partitions."""

from __future__ import annotations

import os
import re
from array import array

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Every Unicode white-space character, as the byte-level split rule sees it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Chunks of a text whose tokens do not depend on what stands around them. Runs of plain
# letters and of punctuation (no apostrophe, which may open a contraction) are chunks of
# their own where nothing can join them; all else is cut only at white space.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_MARKS = r"!-&(-/:-@\[-_{-~"

# For vocabularies that drop white space.
BLANK_DROPPED = (f"[{_LETTERS}]+(?=[\x20\x09-\x0d{_MARKS}]|$)|[{_MARKS}]+(?=[\x20\x09-\x0d{_LETTERS}]|$)|"
                 "[^\x20\x09-\x0d]+")

# For byte-level vocabularies, where a blank belongs to the word after it.
BYTE_LEVEL = (f" ?[{_LETTERS}]+(?=[{_SPACE}{_MARKS}]|$)|[{_MARKS}]+(?=[{_SPACE}{_LETTERS}]|$)|"
              f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_json(file: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read where the job starts so that tasks need no such file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


class ChunkEncoder(dict):
    """Encode texts chunk by chunk, asking the tokenizer once for each distinct chunk.

    Text repeats its words far more often than it invents new ones, so most
    chunks are answered from memory: this dictionary of their ids. It holds up
    to ``max_chars`` characters; then it is emptied and learns anew. Strings of
    special tokens in a text get those tokens' ids, as in the tokenizers library,
    or with ``special_ids=False`` are ordinary text.
    """

    def __init__(self, definition: str, chunks: str, max_chars: int = 12_000_000, special_ids: bool = True):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special_ids
        self.specials = {t.content: array("I", [i]).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()
                         if special_ids and t.special}
        self.between = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")").split
        self.model = self.tokenizer.model
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.split = re.compile(chunks).findall
        self.max_chars = max_chars
        self.chars = 0

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.removeprefix(" ")
        if word.isascii() and word.isalpha():  # one word of the model; byte-level vocabularies write a blank as G-dot
            word = word.lower() if self.lowers else word
            ids = [t.id for t in self.model.tokenize(word if len(chunk) == len(word) else "\u0120" + word)]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        self.chars += len(chunk)
        self[chunk] = found = array("I", ids).tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; none for a null text."""
        if self.chars > self.max_chars:
            self.clear()
            self.chars = 0
        text = text or ""
        if any(special in text for special in self.specials):
            return b"".join(self.specials.get(part) or b"".join(map(self.__getitem__, self.split(part)))
                            for part in self.between(text))
        return b"".join(map(self.__getitem__, self.split(text)))


def partition_offsets(parts: DataFrame, part: str, size: str) -> dict[int, int]:
    """How much all partitions before each one hold. One number per partition reaches the driver."""
    total, offsets = 0, {}
    for row in parts.groupBy(part).agg(F.sum(size).alias("n")).orderBy(part).toLocalIterator():
        offsets[row[part]] = total
        total += row["n"]
    return offsets
