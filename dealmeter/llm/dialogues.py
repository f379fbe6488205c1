"""Chat training texts from multi-party dialogues, seen by each speaker in turn.

For every participant the dialogue is rendered once with that speaker as the
assistant and all others as named users. Only the assistant's words are to be
learned; their places are given as character spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealmeter.llm.words import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NARRATOR = "system"
RESULT = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("speaker", pa.string()), ("n_turns", pa.int64()),
                    ("text", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _plain(text: str | None) -> str:
    """Text that cannot be taken for the marks around turns."""
    return (text or "").replace("<|", "< |")


def render(turns: list[tuple[str, str | None]], speaker: str, context: int = 0) -> tuple[str, list[dict[str, int]]]:
    """The dialogue as ``speaker`` sees it, and the spans of what ``speaker`` says, closing marks included.

    The first ``context`` turns are shown only and have no spans.
    """
    out, spans, at = [], [], 0
    for i, (name, text) in enumerate(turns):
        if name == speaker:
            head = f"{OPEN}assistant\n"
        elif name == NARRATOR:
            head = f"{OPEN}{NARRATOR}\n"
        else:
            head = f"{OPEN}user name={_plain(name)}\n"
        body = f"{_plain(text)}{CLOSE}"
        if name == speaker and i >= context:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(f"{head}{body}\n")
        at += len(out[-1])
    return "".join(out), spans


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", turns_per_part: int = 512, context_turns: int = 16) -> DataFrame:
    """One row per conversation and participant: ``conv_id, part, speaker, n_turns, text, learned``.

    Turns are ordered by number, ties by speaker and text. Conversations are
    cut into parts of ``turns_per_part`` turn numbers, so that no row grows
    without bound. Each later part begins with the first narrator turn and the
    last ``context_turns`` turns before it, which are not learned again nor
    counted in ``n_turns``; every participant of the conversation sees every
    part. Turns of the narrator (``system``) are shown to all but
    never learned. Exactly repeated turns count once, turns without a number
    come first, a null speaker is ``unknown``, a null text is empty. Turns
    without a conversation belong to none and are left out.
    """
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.coalesce(F.floor(F.col(turn_col) / turns_per_part), F.lit(0)).cast("long").alias("part"),
        F.struct(F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("name"),
                 F.col(text_col).alias("text")).alias("said")).where(F.col("conv_id").isNotNull())
    parts = stored(rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("said")), "dialogue-parts")
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part")
    last = F.slice("said", -F.least(F.size("said"), F.lit(context_turns)), context_turns)
    opening = F.get(F.filter("said", lambda t: t["name"] == NARRATOR), F.lit(0))
    links = parts.select("conv_id", "part", last.alias("last"), opening.alias("opening"),
                         F.array_distinct(F.transform("said", lambda t: t["name"])).alias("names")).select(
        "conv_id", "part", F.count("*").over(whole).alias("parts"),
        F.flatten(F.collect_list("last").over(earlier.rowsBetween(-context_turns, -1))).alias("before"),
        F.first("opening", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("opening"),
        F.array_distinct(F.flatten(F.collect_set("names").over(whole))).alias("names")).where("parts > 1").drop("parts")
    parts = parts.join(stored(links, "dialogue-links", lookup=True), ["conv_id", "part"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                before = (row["before"] or [])[-context_turns:]
                if row["opening"] and row["opening"] not in before:
                    before = [row["opening"], *before]
                said = [(t["name"], t["text"]) for t in before + row["said"]]
                for speaker in sorted({*(row["names"] or []), *(name for name, _ in said)} - {NARRATOR}):
                    text, spans = render(said, speaker, len(before))
                    found.append({"conv_id": row["conv_id"], "part": row["part"], "speaker": speaker,
                                  "n_turns": len(row["said"]), "text": text, "learned": spans})
            yield pa.RecordBatch.from_pylist(found, RESULT)

    return parts.mapInArrow(run, "conv_id long, part long, speaker string, n_turns long, text string, "
                                 "learned array<struct<start:long,end:long>>")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its participants sees it."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
