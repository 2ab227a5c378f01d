"""Chat formatting: exact round trips, loss masks and layouts. All turns are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from chanlake.llm import chat_format as cf

TEXTS = ["hello", "", None, "<|im_end|>\n", "<|im_start|>assistant\nhi<|im_end|>", r"<\|x <\\| <",
         "<", "%0A%25", "a\n\nb\n", "<<||>>", "é日本"]


def test_formatted_turns_read_back_exactly(spark):
    roles = ["user", "assistant", None, "a\nb", "<|im_end|>\n", "%0A", ""]
    rows = [(n, t, r, x) for n, r in enumerate(roles) for t, x in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = cf.with_template(cf.gathered(df.repartition(4)))
    read = done.select("conv_id", "pieces", cf.read_turns(cf.joined(F.col("pieces"))).alias("t"))
    for row in read.collect():
        role = roles[row["conv_id"]] or ""
        assert [tuple(t) for t in row["t"]] == [(role, x or "") for x in TEXTS]
        assert sum(p["loss"] for p in row["pieces"]) == (len(TEXTS) if role == "assistant" else 0)


def test_layouts_give_the_same_turns(spark):
    want = [("user", "q\nmore"), ("assistant", "a")]
    tables = [
        ([([("user", "q\nmore"), ("assistant", "a")],)],
         "messages array<struct<role: string, content: string>>"),
        ([([("human", "q\nmore"), ("gpt", "a")], 5)],
         "conversations array<struct<from: string, value: string>>, other int"),
        ([("q", "more", "a")], "instruction string, input string, output string"),
        ([("q\nmore", "a")], "prompt string, response string"),
        ([("q\nmore", "a", None, None), (None, None, "q\nmore", "a")],
         "prompt string, completion string, instruction string, output string"),
    ]
    for rows, ddl in tables:
        df = spark.createDataFrame(rows, ddl)
        for row in df.select(cf.canonical_turns(df).alias("turns")).collect():
            assert [tuple(t) for t in row["turns"]] == want, ddl


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cf.formatted_digests(df).count() == 0


def test_a_null_field_costs_no_text_where_layouts_are_merged(spark):
    rows = [("q", None, None, None, None), (None, None, "do", None, "a"), (None, None, None, "x", None),
            (None,) * 5]
    df = spark.createDataFrame(rows, "prompt string, response string, instruction string, "
                               "input string, output string")
    found = [[tuple(t) for t in r[0]] for r in df.select(cf.canonical_turns(df)).collect()]
    assert found == [[("user", "q"), ("assistant", "")], [("user", "do"), ("assistant", "a")],
                     [("user", "x"), ("assistant", "")], []]


def test_digests_match_a_plain_reading(spark):
    rows = [(n, t, r, x) for n in range(3) for t, (r, x) in enumerate(
        zip(["user", "assistant"] * 6, TEXTS[n:]))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for found in cf.formatted_digests(df.repartition(3)).collect():
        turns = [(r, x or "") for n, _, r, x in rows if n == found["conv_id"]]
        loss = "".join(x for r, x in turns if r == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (found["n_turns"], found["turns_sha256"], found["loss_chars"], found["loss_sha256"]) == (
            len(turns), digest("".join(f"{r}\n{x}\n" for r, x in turns)), len(loss), digest(loss))
