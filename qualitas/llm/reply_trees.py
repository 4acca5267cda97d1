"""Chat training texts from trees of replies.

A tree of messages has one conversation for each path from its root to a leaf.
Paths are enumerated by self-joins that double the distance to an ancestor each
time, so a path of a thousand replies takes ten joins.  The paths of a tree are
ranked by the sum of their messages' scores, and each chosen path becomes one text.

A turn reads ``<s>role\\ntext</s>``.  Control strings inside a role or text get a
backslash after their first character; where backslashes stand there already, one
more is added, so the original can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from ..sources.storage import shared_dir

OPEN, CLOSE = "<s>", "</s>"
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def threads(conversations: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """A table of turns as trees without branches: each turn replies to the one before it.

    Turns without an order come first, and turns of equal order are sorted by role and text.
    """
    place = F.row_number().over(W.partitionBy(tree).orderBy(F.col(order).asc_nulls_first(), "role", "text"))
    rows = conversations.select(F.col(tree).alias("tree"), place.alias("id"), "role", "text", F.lit(0.0).alias("score"))
    return rows.withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))


def _branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, id, distance) for each message on the path from a leaf to its root."""
    most = messages.count()
    known = messages.select("tree", F.col("id").alias("up"))
    up = messages.select("tree", "id", F.col("parent").alias("up")).join(known, ["tree", "up"]).checkpoint()
    parents = up.select("tree", F.col("up").alias("id")).distinct()
    leaves = messages.select("tree", "id").join(parents, ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("distance"))
    step = 1
    while not up.isEmpty():
        if step > most:
            raise ValueError("some messages reply to each other in a circle")
        higher = paths.join(up, ["tree", "id"]).select(
            "tree", "leaf", F.col("up").alias("id"), (F.col("distance") + step).alias("distance")
        )
        paths = paths.union(higher).checkpoint()
        next_up = up.select("tree", F.col("id").alias("up"), F.col("up").alias("top"))
        up = up.join(next_up, ["tree", "up"]).select("tree", "id", F.col("top").alias("up")).checkpoint()
        step *= 2
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree as texts: (tree, rank, text, loss_spans).

    ``messages`` has (tree, id, parent, role, text, score); a parent that is NULL
    or missing from the tree makes a root.  ``loss_spans`` gives, in characters
    from 0, the begin and end of each assistant text in ``text``.

    Rows without a tree are one tree of their own.  A NULL role or text counts as
    empty and a NULL score as 0.  Of messages that share tree and id, the one with the
    smallest parent, role and text counts.  Paths of equal score rank by their leaf's id.
    """
    shared_dir(messages.sparkSession)
    missing = F.col("tree").isNull()
    tree_type = messages.schema["tree"].dataType
    messages = messages.select(
        F.struct(missing.alias("missing"), F.coalesce("tree", F.lit(0).cast(tree_type)).alias("value")).alias("tree"),
        "id",
        F.struct("parent", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.coalesce("score", F.lit(0.0)).alias("score")).alias("row"),
    )
    messages = messages.groupBy("tree", "id").agg(F.min("row").alias("row")).select("tree", "id", "row.*").checkpoint()
    paths = _branches(messages).join(messages.drop("parent"), ["tree", "id"])
    totals = paths.groupBy("tree", "leaf").agg(F.sum("score").alias("total"))
    best = W.partitionBy("tree").orderBy(F.desc("total"), "leaf")
    chosen = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    turns = paths.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"])

    body = escape(F.col("text"))
    turns = turns.withColumn("turn", F.concat(F.lit(OPEN), escape(F.col("role")), F.lit("\n"), body, F.lit(CLOSE)))
    from_root = W.partitionBy("tree", "rank").orderBy(F.desc("distance"))
    turns = turns.withColumn("end", F.sum(F.char_length("turn")).over(from_root) - len(CLOSE))
    span = F.struct((F.col("end") - F.char_length(body)).alias("begin"), "end")
    turn = F.struct((-F.col("distance")).alias("place"), "turn", F.when(F.col("role") == "assistant", span).alias("span"))
    texts = turns.groupBy("tree", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return texts.select(
        F.when(~F.col("tree.missing"), F.col("tree.value")).alias("tree"),
        "rank",
        F.array_join("turns.turn", "").alias("text"),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    turns = F.filter(F.split(text, CLOSE), lambda t: t != "")

    def parts(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role, body = F.substr(head, F.lit(len(OPEN) + 1)), F.substr(turn, F.char_length(head) + 2)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, parts)


def read_loss_text(text: Column, loss_spans: Column) -> Column:
    """What the loss covers, restored and joined without anything between."""
    part = F.transform(loss_spans, lambda s: unescape(F.substr(text, (s["begin"] + 1).cast(T.IntegerType()), (s["end"] - s["begin"]).cast(T.IntegerType()))))
    return F.array_join(part, "")
