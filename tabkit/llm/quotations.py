"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` marks.  Quoted passages are
matched by their hashes to the message that wrote them, which gives the message replied
to; the replies form conversations, and the quotes are taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import smallest_reachable
from .tables import written

_MARKS = r"^(?:\s*>)+"


def _level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _normal(line: Column) -> Column:
    """A line without marks, in lower case and with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def _passages(messages: DataFrame) -> DataFrame:
    """What each message wrote (level 0) and quotes, by line and as a whole.

    A whole passage is hashed with the one quoted a level deeper, which tells equal
    answers to different messages apart.
    """
    parsed = F.filter(
        F.transform(F.split("text", "\n"), lambda line: F.struct(_level(line).alias("level"), _normal(line).alias("line"))),
        lambda x: x["line"] != "",
    )
    at = lambda level: F.concat_ws("\n", F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"]))
    passage = lambda level, whole, key, text: F.struct(
        level.alias("level"), F.lit(whole).alias("whole"), key.alias("passage"), F.length(text).alias("chars")
    )
    wholes = F.transform(
        F.array_distinct(F.transform("lines", lambda x: x["level"])),
        lambda level: passage(level, True, F.xxhash64(at(level), F.lit(">"), at(level + 1)), at(level)),
    )
    single = F.transform("lines", lambda x: passage(x["level"], False, F.xxhash64(x["line"]), x["line"]))
    return (
        messages.where(F.col("message_id").isNotNull())
        .select("message_id", F.explode(F.array(parsed)).alias("lines"))  # parsed once, not once per use
        .select("message_id", F.inline(F.concat(wholes, single)))
    )


def _authors(passages: DataFrame) -> DataFrame:
    """Quoted passages with the last message before the quoting one that wrote them.

    ``part`` numbers the parts of the table's order by passage and message, so a very
    common passage is spread over several; each takes over the last author before it.
    """
    wrote = F.when(F.col("level") == 0, F.col("message_id"))
    before = Window.partitionBy("passage", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    edges = passages.groupBy("part").agg(F.array(F.min("passage"), F.max("passage")).alias("ends")).select(F.explode("ends").alias("passage")).distinct()
    parts = Window.partitionBy("passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        passages.join(F.broadcast(edges), "passage")
        .groupBy("passage", "part")
        .agg(F.max(wrote).alias("last"))
        .select("passage", "part", F.max("last").over(parts).alias("carried"))
        .where("carried is not null")
    )
    return (
        passages.withColumn("author", F.max(wrote).over(before))
        .where("level > 0")
        .join(F.broadcast(carried), ["passage", "part"], "left")
        .withColumn("author", F.coalesce("author", "carried"))
        .where("author is not null")
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages in the conversations that their quotes imply.

    ``messages`` has an integer ``message_id``, in the order of sending, and ``text``;
    other columns are ignored.  A message answers the one whose own words it quotes as a
    whole, with what that message quoted itself, or else the one of whose lines it quotes
    most, counted in characters.  If nobody wrote what is quoted directly, the next deeper
    level counts.  Only earlier messages can be answered; of several that wrote the same,
    the last one is.

    Returns a row per message: ``conversation_id`` (the smallest id in it),
    ``message_id``, ``reply_to`` (null if nothing earlier is quoted), ``quote_levels``
    and ``text`` without quotes, sorted by conversation and message.  Null texts stay
    null; rows without an id are conversations without one.  Repeated rows stay.
    """
    messages = messages.select("message_id", "text")
    authors = _authors(written(_passages(messages).repartitionByRange("passage", "message_id").withColumn("part", F.spark_partition_id()), "passages"))
    votes = authors.groupBy("message_id", "level", "whole", "author").agg(F.sum("chars").alias("chars"))
    best = F.struct(-F.col("level"), "whole", "chars", "author")
    replies = written(votes.groupBy("message_id").agg(F.max_by("author", best).alias("reply_to")), "replies")
    groups = smallest_reachable(replies.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))
    split = F.split("text", "\n")
    levels = F.coalesce(F.array_max(F.transform(split, _level)), F.lit(0)).cast("int")
    own = F.trim(F.array_join(F.filter(split, lambda line: _level(line) == 0), "\n"))
    return (
        messages.select("message_id", levels.alias("quote_levels"), own.alias("text"))
        .join(replies, "message_id", "left")
        .join(groups.withColumnRenamed("node", "message_id"), "message_id", "left")
        .select(F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "reply_to", "quote_levels", "text")
        .orderBy("conversation_id", "message_id")
    )
