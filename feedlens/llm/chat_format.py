"""Reply trees to training conversations.

Messages name the message they answer, so a tree holds many possible
conversations. The operator follows the paths from every leaf to its root by
self-joins, ranks the branches by their score, and writes each chosen path as one
conversation in a chat template. Everything runs as DataFrame operations.

Template, for each turn: `<|role|>`, a line break, the text, `</s>`, a line break.
Control strings inside a text (`<|`, `<s>`, `</s>`, `[INST]`, `[/INST]`) get a `&`
after their first character, and so do those that have some already; `unescaped`
takes one off again, which gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

TURN_END = "</s>\n"
_CONTROL = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, r"([<\[])(&*)" + _CONTROL, "$1&$2$3")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"([<\[])&(&*)" + _CONTROL, "$1$2$3")


def ranked_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The best `branches` root-to-leaf paths of every tree: tree_id, rank, turn, node_id.

    `messages` has tree_id, node_id, parent_id (null for a root) and score. Rank 1
    is the path with the highest mean score (null counts as 0), ties going to the
    smaller leaf; `turn` counts from 1 at the root.

    Each self-join doubles the distance that a message looks up its path, so a
    conversation of n turns takes about log2(n) joins, and as many to list the
    messages of the chosen paths. A message whose parent does not exist is a root;
    messages that answer each other in a ring have none and are left out.
    """
    here, up = ["tree_id", "node_id"], ["tree_id", "up"]
    known = messages.select("tree_id", F.col("node_id").alias("up")).distinct().withColumn("known", F.lit(True))
    nodes = messages.select(*here, F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
    step = nodes.join(known, up, "left").select(
        *here, F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).alias("turn")
    )
    levels = [stored(step, "replies")]
    size = levels[0].count()
    while 2 ** len(levels) <= 2 * size and not levels[-1].where("up is not null").isEmpty():
        step = levels[-1]
        above = step.select(
            "tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"),
            F.col("score").alias("more"), F.col("turn").alias("turns"),
        )
        # Messages that have reached their root only wait.
        climbing = step.where("up is not null").join(above, up).select(
            *here, F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("turn") + F.col("turns")).alias("turn"),
        )
        step = step.where("up is null").unionByName(climbing)
        levels.append(stored(step, "replies"))
    answered = levels[0].where("up is not null").select("tree_id", F.col("up").alias("node_id")).distinct()
    leaves = levels[-1].where("up is null").join(answered, here, "left_anti")
    best_first = Window.partitionBy("tree_id").orderBy((F.col("score") / F.col("turn")).desc(), "node_id")
    path = leaves.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= branches)
    path = path.select(*here, "rank", "turn")
    for k, step in reversed(list(enumerate(levels[:-1]))):
        older = path.join(step.where("up is not null").select(*here, "up"), here)
        path = path.unionAll(older.select("tree_id", F.col("up").alias("node_id"), "rank", F.col("turn") - 2**k))
        path = stored(path, "paths")
    return path.select("tree_id", "rank", "turn", "node_id")


def conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """The best `branches` paths of each tree as text: tree_id, rank, formatted, segments.

    `messages` has tree_id, node_id, parent_id, role, text and score; other columns
    are ignored, and a null role or text counts as empty. node_id is unique in its
    tree. Messages without a tree_id make up one tree. `segments` are the pieces that make up `formatted`, each with `loss`: true
    for the texts that a model is trained on, those of the role `learn`.
    """
    # Joins pass over a null, but not over a struct that holds one.
    messages = messages.withColumn("tree_id", F.struct(F.col("tree_id").alias("id")))
    steps = ranked_paths(messages, branches)
    texts = messages.select(
        "tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    # Roles are written as in a URL, which leaves plain names alone.
    opening = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))
    pieces = F.array(
        piece(opening, F.lit(False)), piece(escaped(F.col("text")), F.col("role") == learn),
        piece(F.lit(TURN_END), F.lit(False)),
    )
    turns = steps.join(texts, ["tree_id", "node_id"]).select("tree_id", "rank", "turn", pieces.alias("pieces"))
    whole = turns.groupBy("tree_id", "rank").agg(F.sort_array(F.collect_list(F.struct("turn", "pieces"))).alias("t"))
    segments = F.flatten(F.transform("t", lambda t: t["pieces"]))
    whole = whole.select("tree_id.id", "rank", segments.alias("segments")).withColumnRenamed("id", "tree_id")
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return whole.select("tree_id", "rank", formatted.alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation: an array of (role, text), as they were before."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    body = lambda t: F.substring_index(t, "|>\n", 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            F.url_decode(F.substring(body(t), F.lit(3), F.length(body(t)))).alias("role"),
            unescaped(F.substring(t, F.length(body(t)) + 4, F.length(t))).alias("text"),
        ),
    )


def loss_text(segments: Column) -> Column:
    """All text that a model is trained on, in order, as it was before."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")


def as_reply_trees(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Rows go by turn, those without one first; where a turn repeats, by role and
    text. Every row counts.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    n = F.row_number().over(by_turn)
    return turns.select(
        F.col("conv_id").alias("tree_id"), n.alias("node_id"), F.when(n > 1, n - 1).alias("parent_id"),
        "role", "text", F.lit(1.0).alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and report what a reader gets back from the result.

    For each conversation: its turns, the digest of its roles and texts, the length
    and digest of the text under the loss mask, and the length of the whole.
    """
    trees = stored(as_reply_trees(turns), "turns")
    made = conversations(trees).select("*", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("learned"))
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
