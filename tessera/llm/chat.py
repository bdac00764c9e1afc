r"""Chat transcripts as training examples, one per assistant turn.

Turns are rendered as ``### role: text</turn>``. Control strings inside a role or a text are broken up with
backslashes, which ``unescape`` takes out again. A conversation is rendered once; each assistant turn then
gives an example that ends with it, holding all earlier turns as context, with only that reply trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"


def escape(text: Column) -> Column:
    r"""Break up control strings: afterwards the text has no ``#`` without a backslash and no ``</turn>``."""
    for plain, marked in (("\\", "\\\\"), ("#", "\\#"), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(plain), F.lit(marked))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 1), ``text``, ``loss_start``, ``loss_end``, ``is_last``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Positions are code
    points from 0, the end exclusive. Turns behind the last trained reply, or of a conversation without one,
    are kept as a last example with nothing to train (start equals end). NULL roles and texts are empty; turns
    with equal numbers are ordered by role and text, and repeated rows stay; rows with a NULL ``conv_id`` form
    one conversation. A conversation is one training text, so its turns do meet in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # a colon would end the role early
    head = F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(ROLE_END))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("plain"), head.alias("head"), escape(text).alias("body")).alias("t"))
    convs = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    convs = convs.withColumn("whole", F.array_join(F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), ""))

    # running end of every turn, kept for the trained ones: their reply and the end of the example
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<s:bigint,e:bigint,stop:bigint>>").alias("found"))

    def step(acc, t):
        begin = acc["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        stop = end + len(TURN_END)
        one = F.array(F.struct(begin.alias("s"), end.alias("e"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(t["role"] == trained_role, F.concat(acc["found"], one)).otherwise(acc["found"]).alias("found"))

    convs = convs.withColumn("acc", F.aggregate("turns", start, step))
    size, found = F.col("acc.at"), F.col("acc.found")
    rest = F.array(F.struct(size.alias("s"), size.alias("e"), size.alias("stop")))
    covered = F.coalesce(F.try_element_at(found, F.lit(-1))["stop"], F.lit(0)) == size
    spans = F.when(covered, found).otherwise(F.concat(found, rest))
    out = convs.select("conv_id", "whole", size.alias("size"), F.posexplode(spans).alias("k", "span"))
    return out.select("conv_id", (F.col("k") + 1).alias("example"),
                      F.substring("whole", F.lit(1), F.col("span.stop").cast("int")).alias("text"),
                      F.col("span.s").alias("loss_start"), F.col("span.e").alias("loss_end"),
                      (F.col("span.stop") == F.col("size")).alias("is_last"))


def read_turns(text: Column) -> Column:
    """The turns of an example as ``array<struct<role, text>>``."""
    parts = F.split(text, F.lit(TURN_END))
    head = r"(?s)^### ((?:[^\\:]|\\.)*): "

    def parse(turn):
        return F.struct(unescape(F.regexp_extract(turn, head, 1)).alias("role"),
                        unescape(F.regexp_replace(turn, head, "")).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), parse)


def example_digests(turns: DataFrame) -> DataFrame:
    """Round-trip digests of the training examples, one row per conversation.

    Everything is read back from the finished examples: ``n_turns`` and ``turns_sha256`` (role, newline, text,
    newline per turn) from the one that holds all turns, ``loss_chars`` and ``loss_sha256`` from the text under
    the loss masks; ``formatted_chars`` is the length of all examples together.
    """
    ex = training_examples(turns)
    under = F.substring("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))
    ex = ex.select("conv_id", F.length("text").cast("long").alias("chars"), F.struct("example", unescape(under).alias("text")).alias("loss"),
                   F.when(F.col("is_last"), read_turns(F.col("text"))).alias("turns"))
    got = ex.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list("loss")), lambda x: x["text"]), "").alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return got.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
