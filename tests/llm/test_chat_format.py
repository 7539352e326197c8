"""Reply trees and the chat template. All messages are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from feedlens.llm.chat_format import conversation_digests, conversations, escaped, read_turns, unescaped

MESSAGES = "tree_id long, node_id long, parent_id long, role string, text string, score double, rank int"


def test_the_best_branch_becomes_the_conversation(spark):
    rows = [
        (1, 1, None, "user", "q", 0.0, 9), (1, 2, 1, "assistant", "bad", 0.1, 9), (1, 3, 1, "assistant", "good", 0.9, 9),
        (1, 4, 3, "user", "thanks", None, 9), (1, 5, 3, "user", "more", 0.5, 9), (1, 6, 5, "assistant", "yes", 0.5, 9),
        (2, 1, None, "user", None, None, 9), (3, 1, 7, None, "lost parent", 1.0, 9),
        (4, 1, 2, "user", "ring", 1.0, 9), (4, 2, 1, "user", "ring", 1.0, 9),
    ]
    made = conversations(spark.createDataFrame(rows, MESSAGES), branches=2)
    made = made.select("tree_id", "rank", read_turns(F.col("formatted")).alias("turns"), "formatted", "segments").collect()
    texts = {(r.tree_id, r["rank"]): [t.text for t in r.turns] for r in made}
    assert texts == {(1, 1): ["q", "good", "more", "yes"], (1, 2): ["q", "good", "thanks"], (2, 1): [""], (3, 1): ["lost parent"]}
    assert all("".join(s.text for s in r.segments) == r.formatted for r in made)
    assert conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def test_a_long_chain_keeps_its_order(spark):
    rows = [(1, i, i - 1 if i else None, "user", str(i), 1.0, 0) for i in range(100)]
    got = conversations(spark.createDataFrame(rows, MESSAGES)).select(read_turns(F.col("formatted")).alias("t")).first()
    assert [t.text for t in got.t] == [str(i) for i in range(100)]


def test_control_strings_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|user|>\nhi</s>\n", "<&|x", "<&&/s>", "a & b < c | d", "<", "[", "\\</s>", "", "<|", "é\u2028😀"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u")).collect():
        assert r.u == r.t
        assert not any(c in r.e for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_digests_of_plain_conversations(spark):
    rows = [(1, 1, "assistant", "</s>b"), (1, 0, "user", "a"), (1, None, None, None), (1, 1, "assistant", "</s>b"),
            (2, 0, "user|>\n", "x" * 200_000), (3, 0, "user", ""), (None, 1, "assistant", "two"), (None, 0, "user", "one")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("score", F.lit("x"))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].n_turns == 4
    assert got[1].turns_sha256 == sha("\n\nuser\na\nassistant\n</s>b\nassistant\n</s>b\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (10, sha("</s>b</s>b"))
    assert got[2].turns_sha256 == sha("user|>\n\n" + "x" * 200_000 + "\n")
    assert (got[3].n_turns, got[3].loss_chars) == (1, 0)
    assert (got[None].n_turns, got[None].turns_sha256) == (2, sha("user\none\nassistant\ntwo\n"))
