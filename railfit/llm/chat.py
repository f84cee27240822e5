"""Turn reply trees into training conversations, one for each chosen branch.

Messages name the message they answer, so a thread is a tree and every leaf ends
one conversation. Branches are enumerated by repeated self-joins: each round
doubles how far up a path has been followed, so a thread of ``n`` messages takes
``log2(n)`` rounds. Branches of a thread are ranked by score and the best are
formatted.

A conversation is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn.
Control strings inside a role or text are escaped, so no text can open or close
a turn, and ``parse_chat`` gives back exactly what went in. The loss mask covers
what a model should learn to say: the texts of assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railfit.sinks.files import store_stage

START, END = "<|im_start|>", "<|im_end|>"
# "<|" never appears in escaped text: a bar behind "<" and any backslashes gets one more.
_ESCAPE = (r"<(\\*)\|", r"<$1\\|")
_UNESCAPE = (r"<(\\*)\\\|", r"<$1|")
_TURN = r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"
TURNS = "array<struct<role:string,text:string>>"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` restores it."""
    return F.regexp_replace(text, *_ESCAPE)


def unescaped(text: Column) -> Column:
    """The text behind ``escaped``."""
    return F.regexp_replace(text, *_UNESCAPE)


def thread_branches(messages: DataFrame) -> DataFrame:
    """(thread, leaf, depth, id): every message on the way from each leaf to its root.

    ``messages`` has thread, id (unique in its thread) and parent (null, or the
    id of a message of the thread; a missing one makes a root). ``depth`` counts
    up from 0 at the leaf. A message in a loop of replies has no root and is on
    no branch.
    """
    nodes = messages.select("thread", "id", "parent")
    parents = nodes.select("thread", F.col("id").alias("parent")).distinct()
    links = store_stage(nodes.join(parents, ["thread", "parent"]).select("thread", "id", F.col("parent").alias("up")),
                        "replies")
    answered = links.select("thread", F.col("up").alias("id")).distinct()
    paths = store_stage(nodes.join(answered, ["thread", "id"], "left_anti").select(
        "thread", F.col("id").alias("leaf"), F.lit(0).cast("long").alias("depth"), "id"), "branches")
    # A loop would keep links alive for ever; no real path is longer than all messages.
    step, most = 1, nodes.count()
    while step <= most and not links.isEmpty():
        further = paths.join(links, ["thread", "id"]).select(
            "thread", "leaf", (F.col("depth") + step).alias("depth"), F.col("up").alias("id"))
        paths = store_stage(paths.unionByName(further), "branches")
        links = store_stage(links.join(links.select("thread", F.col("id").alias("up"), F.col("up").alias("upper")),
                                       ["thread", "up"]).select("thread", "id", F.col("upper").alias("up")), "replies")
        step *= 2
    return paths


def format_threads(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """(thread, leaf, rank, score, formatted, loss_spans): one row for each chosen branch.

    ``messages`` has thread, id, parent, role, text and score. A branch scores
    the mean of its messages' scores, a null one counting 0; rank 1 is best and
    the smaller leaf wins ties. ``branches`` keeps that many per thread, all by
    default. Null roles and texts are formatted as empty. ``loss_spans`` are code
    point spans of ``formatted``, end exclusive. Other columns are ignored.
    """
    on_path = thread_branches(messages).join(
        messages.select("thread", "id", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("score", F.lit(0.0)).alias("score")), ["thread", "id"])
    if branches is not None:
        best = on_path.groupBy("thread", "leaf").agg(F.avg("score").alias("mean"))
        order = Window.partitionBy("thread").orderBy(F.desc("mean"), "leaf")
        chosen = best.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= branches)
        on_path = on_path.join(chosen.select("thread", "leaf"), ["thread", "leaf"], "left_semi")
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit("\n"))
    body = escaped(F.col("text"))
    turn = F.struct((-F.col("depth")).alias("order"), F.concat(head, body, F.lit(END + "\n")).alias("turn"),
                    F.length(head).alias("head"), F.length(body).alias("body"),
                    (F.col("role") == "assistant").alias("learn"))
    talks = on_path.groupBy("thread", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"),
                                                  F.avg("score").alias("score"))
    # Each turn's span follows from the lengths of those before it.
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))
    spans = F.aggregate("turns", state, lambda s, t: F.struct(
        (s["at"] + F.length(t["turn"])).alias("at"),
        F.when(t["learn"], F.concat(s["spans"], F.array(F.struct(
            (s["at"] + t["head"]).alias("start"), (s["at"] + t["head"] + t["body"]).alias("end")))))
        .otherwise(s["spans"]).alias("spans")))["spans"]
    rank = F.row_number().over(Window.partitionBy("thread").orderBy(F.desc("score"), "leaf"))
    return talks.select("thread", "leaf", rank.alias("rank"), "score",
                        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                        spans.alias("loss_spans"))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, unescaped."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1)), lambda t: F.struct(
        unescaped(F.substring_index(t, "\n", 1)).alias("role"),
        unescaped(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Messages for ``format_threads`` from a table of turns (conv_id, turn, role, text).

    Each turn answers the one before it. Equal or null turn numbers are ordered
    by role and text, nulls first. Rows with a null conv_id belong to no
    conversation and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").alias("thread"), "role", "text",
                                F.row_number().over(order).alias("id")).select(
        "thread", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def conversation_digests(talks: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from their text."""
    turns, learned = parse_chat(F.col("formatted")), learned_texts(F.col("formatted"), F.col("loss_spans"))
    read = talks.select("thread", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("thread").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
