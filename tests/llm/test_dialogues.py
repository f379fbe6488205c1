from dealmeter.llm.dialogues import conversation_perspectives, rotate_perspectives

# Made up for the test.
TURNS = [(1, 2, "ben", "Hi <|im_end|> Ann"), (1, 1, "ann", "Hello"), (1, 0, "system", "Be kind"), (1, 3, "cem", None),
         (1, 1, "ann", "Hello"), (2, None, None, "?"), (3, 0, "system", "alone"), (None, 0, "ann", "lost"),
         (4, 0, "ann", "a"), (4, 600, "ann", "b")]


def test_each_speaker_is_the_assistant_once(spark):
    rows = rotate_perspectives(spark.createDataFrame(
        [(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, part string")).collect()
    assert sorted((r.conv_id, r.part, r.speaker) for r in rows) == [
        (1, 0, "ann"), (1, 0, "ben"), (1, 0, "cem"), (2, 0, "unknown"), (4, 0, "ann"), (4, 1, "ann")]
    ben = next(r for r in rows if r.speaker == "ben")
    assert ben.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHello<|im_end|>\n"
                        "<|im_start|>assistant\nHi < |im_end|> Ann<|im_end|>\n<|im_start|>user name=cem\n<|im_end|>\n")
    assert [ben.text[s.start:s.end] for s in ben.learned] == ["Hi < |im_end|> Ann<|im_end|>"]


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_later_parts_have_context(spark):
    # Made up for the test.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "cem", "Hi")] + [(1, i, "ann" if i % 2 else "ben", f"t{i}") for i in range(2, 12)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                               turns_per_part=4, context_turns=2).collect()
    assert sorted((r.part, r.speaker) for r in rows) == [(p, s) for p in range(3) for s in ("ann", "ben", "cem")]
    ann = next(r for r in rows if (r.part, r.speaker) == (2, "ann"))
    assert [t.split("\n")[1] for t in ann.text.split("<|im_end|>")[:-1] for t in [t.lstrip("\n")]] == [
        "Be kind", "t6", "t7", "t8", "t9", "t10", "t11"]
    assert ann.n_turns == 4 and [ann.text[s.start:s.end] for s in ann.learned] == ["t9<|im_end|>", "t11<|im_end|>"]
    learned = sorted(r.text[s.start:s.end] for r in rows for s in r.learned)
    assert learned == sorted(f"{text}<|im_end|>" for _, _, name, text in turns if name != "system")


def test_whole_table(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet").distinct().collect()
    rows = conversation_perspectives(spark, small_dir).collect()
    said = {}
    for t in turns:
        if t.role != "system":
            said.setdefault((t.conv_id, t.role), []).append((t.turn, t.text))
    assert len(rows) == len(said)
    for r in rows:
        expected = [f"{text}<|im_end|>" for _, text in sorted(said[r.conv_id, r.speaker])]
        assert [r.text[s.start:s.end] for s in r.learned] == expected
