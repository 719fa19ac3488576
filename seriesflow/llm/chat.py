"""Formatting reply trees as chat conversations, with DataFrame operations only.

Messages of a conversation form trees by their parents. Self-joins that double the distance
they reach give every message its distance from the root and the score of the path to it.
The best leaves are chosen, the same joins list the messages of their paths, and each path
becomes one text. Control strings inside roles and texts are escaped, so that the turns
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE_END = "<|line|>"  # a line end inside a role
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with one more backslash in every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def replies_in_turn(conversations: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each row answers the one before it.

    Rows are taken by turn, null first, then by role and text; a null role or text is empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", "role", "text")
            .withColumn("message_id", F.row_number().over(order).cast("bigint"))
            .select("conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                    F.lit(0.0).alias("score")))


def ancestors(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: each message's ancestor 2**k steps up, and the score from it on.

    The last of them has no ancestors left, so its scores are those of whole paths. A parent
    that doesn't exist or doesn't come before its reply makes the reply a root.
    """
    known = messages.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    steps = [messages.where("message_id is not null").join(known, ["conv_id", "parent_id"], "left")
             .select("conv_id", "message_id",
                     F.when(F.col("known") & (F.col("parent_id") < F.col("message_id")), F.col("parent_id")).alias("up"),
                     F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("depth")).checkpoint()]
    while not steps[-1].where("up is not null").isEmpty():
        above = steps[-1].select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                                 F.col("total").alias("more"), F.col("depth").alias("higher"))
        # Only messages that haven't reached their root go on.
        further = steps[-1].where("up is not null").join(above, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("higher")).alias("depth"))
        steps.append(steps[-1].where("up is null").union(further).checkpoint())
    return steps


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The messages on the ``branches`` best paths of each conversation: conv_id, leaf, message_id.

    A path is as good as its messages' mean score; ties go to the smaller leaf.
    """
    steps = ancestors(messages)
    parents = steps[0].where("up is not null").select("conv_id", F.col("up").alias("message_id")).distinct()
    order = Window.partitionBy("conv_id").orderBy((F.col("total") / F.col("depth")).desc(), "message_id")
    paths = (steps[-1].join(parents, ["conv_id", "message_id"], "left_anti")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches)
             .select("conv_id", F.col("message_id").alias("leaf"), "message_id").checkpoint())
    for step in steps[:-1]:
        up = step.where("up is not null").select("conv_id", "message_id", "up")
        # Written each time, as the plan would double with every step.
        paths = paths.union(paths.join(up, ["conv_id", "message_id"]).select("conv_id", "leaf", "up")).checkpoint()
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: conv_id, leaf, n_turns, formatted and loss_spans.

    ``messages`` has conv_id, message_id (unique in a conversation), parent_id, role, text
    and score; other columns are not read. ``loss_spans`` holds start (from 0) and length,
    in characters of ``formatted``, of each text to train on: what the assistant says.
    Messages without a conversation or an id are left out.
    """
    line = Window.partitionBy("conv_id", "leaf").orderBy("message_id")
    header = F.concat(F.lit(START), F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_END)),
                      F.lit("\n"))
    turns = (best_paths(messages, branches)
             .join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
             .withColumns({"header": header, "body": escaped(F.coalesce("text", F.lit("")))})
             .withColumn("turn", F.concat("header", "body", F.lit(f"{END}\n")))
             .withColumn("start", F.sum(F.length("turn")).over(line) - F.length("turn") + F.length("header"))
             .withColumn("span", F.when(F.col("role") == TRAINED_ROLE,
                                        F.struct("start", F.length("body").cast("bigint").alias("length")))))
    in_order = F.array_sort(F.collect_list(F.struct("message_id", "turn")))["turn"]
    return turns.groupBy("conv_id", "leaf").agg(
        F.count("*").alias("n_turns"), F.array_join(in_order, "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    pattern = F.lit(r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n")
    return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)),
                      F.regexp_extract_all(formatted, pattern, F.lit(2)),
                      lambda role, text: F.struct(unescaped(F.replace(role, F.lit(LINE_END), F.lit("\n"))).alias("role"),
                                                  unescaped(text).alias("text")))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and describes what reads back from them."""
    formatted = format_conversations(replies_in_turn(conversations))
    turns = read_turns(F.col("formatted"))
    return (formatted.withColumns({"turns": turns, "trained": trained_text(F.col("formatted"), F.col("loss_spans"))})
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
