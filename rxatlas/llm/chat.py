"""Reply trees formatted as training conversations.

Messages form trees by their parent.  Self-joins that double their reach list
every root-to-leaf path, the best-scored branches of each tree are kept, and
each becomes one string in which control marks cannot be forged: the characters
that open a mark are escaped inside texts, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Escapes for texts: the escape character itself, then what opens a control mark; roles also end at a line break.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("[", "\\o"), ("\n", "\\n"))


def _escaped(text: Column, role: bool = False) -> Column:
    for plain, code in ESCAPES if role else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """Text or role as it was before formatting."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of the reply trees.

    ``messages`` holds ``tree``, ``message``, ``parent`` and any other columns.
    Rows that repeat a message of a tree count once, with the least parent.  A message whose parent is null, missing or not
    smaller than itself is a root, so malformed trees have no cycles.  Returns
    ``tree, leaf, message, above``: how many replies lie below the message on
    its path.  Round k joins paths with ancestors 2^k replies away, so a
    conversation of n turns takes about log2(n) rounds.
    """
    known = materialize(messages.groupBy("tree", "message").agg(F.min(F.struct("parent"))["parent"].alias("parent")))
    here = known.select("tree", "message")
    link = known.where("parent < message")
    link = materialize(
        link.alias("m").join(here.alias("p"), F.expr("m.tree <=> p.tree and m.parent = p.message"), "left_semi")
    )
    leaves = here.alias("m").join(link.alias("c"), F.expr("m.tree <=> c.tree and m.message = c.parent"), "left_anti")
    paths = materialize(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above")))
    up, step = link, 1
    while not up.isEmpty():
        jump = up.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("parent").alias("p"))
        at = F.expr("tree <=> t and message = m")
        further = paths.join(jump, at).select("tree", "leaf", F.col("p").alias("message"), F.col("above") + step)
        paths = materialize(paths.union(further))
        up = materialize(
            up.join(jump, F.expr("tree <=> t and parent = m")).select("tree", "message", F.col("p").alias("parent"))
        )
        step *= 2
    return paths


def format_branches(messages: DataFrame, keep: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The ``keep`` best branches of each reply tree as formatted conversations.

    ``messages`` holds ``tree, message, parent, role, text, score``.  Branches
    rank by their summed score, then by smaller leaf.  Null roles and texts
    count as empty, null scores as 0; of rows that repeat a message, the least by
    parent, role, text and score counts.  Returns ``tree, leaf, branch_score,
    formatted`` and ``loss_spans``: the (start, length) in code points of each
    text by ``trained_role``, the only parts a trainer should learn from.

    Branches are ranked by ids and scores alone; only the kept ones meet their texts.
    """
    said = F.struct(
        "parent",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0)).cast("double").alias("score"),
    )
    texts = materialize(messages.groupBy(F.col("tree").alias("t"), F.col("message").alias("m")).agg(F.min(said).alias("said")).select("t", "m", "said.*"))
    at = F.expr("tree <=> t and message = m")
    paths = reply_paths(messages)
    scored = paths.join(texts.select("t", "m", "score"), at).groupBy("tree", "leaf").agg(F.sum("score").alias("branch_score"))
    best = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    scored = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep)
    scored = scored.select(F.col("tree").alias("b"), F.col("leaf").alias("end"), "branch_score")
    path = Window.partitionBy("tree", "leaf")
    lead = F.concat(F.lit(OPEN), _escaped(F.col("role"), role=True), F.lit("\n"))
    turns = (
        paths.join(scored, F.expr("tree <=> b and leaf = end"))
        .join(texts.select("t", "m", "role", "text"), at)
        .withColumn("lead", lead)
        .withColumn("body", _escaped(F.col("text")))
        .withColumn("size", F.length("lead") + F.length("body") + len(CLOSE))
        .withColumn("stop", F.sum("size").over(path.orderBy(F.desc("above"))))
    )
    span = F.struct(
        (F.col("stop") - F.length("body") - len(CLOSE)).cast("int").alias("start"), F.length("body").alias("length")
    )
    turn = F.struct("stop", F.concat("lead", "body", F.lit(CLOSE)).alias("turn"))
    return turns.groupBy("tree", "leaf", "branch_score").agg(
        F.array_join(F.sort_array(F.collect_list(turn))["turn"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias("loss_spans"),
    )


def parsed_turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, len(OPEN) + 1, 2**31 - 1), "\n", 1)).alias("role"),
            unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text"),
        ),
    )


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")
