"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MARKS = r"^((?:[ \t]*>)*)"
_SENTENCE_END = r"(?<=[.!?\u2026\u3002]) "


def _runs(messages: DataFrame) -> DataFrame:
    """Runs of lines at one quote level, an empty line ending each: the lines as written, and their sentences.

    Sentences are in lower case with single spaces, so that rewrapped quotes still match.
    """
    lines = messages.select("conv_id", "turn", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    words = F.btrim(F.regexp_replace(F.lower(F.regexp_replace("line", _MARKS, "")), r"\s+", " "))
    marks = F.regexp_replace(F.regexp_extract("line", _MARKS, 1), "[^>]", "")
    lines = lines.select("*", words.alias("words"), F.when(words != "", F.length(marks)).alias("level"))
    order = Window.partitionBy("conv_id", "turn").orderBy("pos")
    starts = F.col("level").isNotNull() & ~F.lag("level").over(order).eqNullSafe(F.col("level"))
    lines = lines.withColumn("run", F.sum(starts.cast("int")).over(order))
    runs = lines.groupBy("conv_id", "turn", "run").agg(
        F.coalesce(F.max("level"), F.lit(0)).alias("level"), F.array_sort(F.collect_list(F.struct("pos", "line", "words"))).alias("lines")
    )
    sentences = F.split(F.btrim(F.array_join("lines.words", " ")), _SENTENCE_END)
    return runs.select("conv_id", "turn", "run", "level", F.array_join("lines.line", "\n").alias("written"), sentences.alias("sentences"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Turn messages with quoted passages into conversations in reply order.

    A quoted passage is linked if earlier messages of its conversation wrote all its
    sentences at no quote level; it belongs to the latest one that wrote its longest
    sentence. The message answered is the one quoted at the lowest level. Returns a row
    per message: conv_id, turn, role, text without linked quotes, reply_to (the turn it
    answers, null if it quotes no earlier message), n_quotes and n_linked (quoted
    passages, and those linked). Sorted by turn, a conversation has every message behind
    the one it answers.

    A linked quote goes with the empty lines behind it; all else in a text stays as it
    was written, quotes of unknown origin and lines that only look like quotes included.
    Messages without a turn are left out; a null text is empty; repeated rows count
    once, and of several texts for one turn the first in order stays.
    """
    messages = messages.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(
        F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role")).alias("m")
    ).select("conv_id", "turn", "m.role", "m.text")
    sentences = _runs(messages).select("conv_id", "turn", "run", "level", "written", F.posexplode("sentences").alias("at", "sentence")).select(
        "conv_id",
        "turn",
        "run",
        "level",
        F.when(F.col("at") == 0, F.col("written")).alias("written"),
        F.xxhash64("sentence").alias("hash"),
        F.struct(F.length("sentence").alias("length"), (-F.col("at")).alias("back")).alias("size"),
    )
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    sentences = sentences.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
    source = F.when((F.min("level") > 0) & (F.count("source") == F.count("*")), F.max_by("source", "size"))
    runs = sentences.groupBy("conv_id", "turn", "run").agg(
        F.min("level").alias("level"), F.max("written").alias("written"), source.alias("source")
    )
    linked = F.col("source").isNotNull()
    own = F.array_sort(F.collect_list(F.when(~linked, F.struct("run", "written"))))
    by_message = runs.groupBy("conv_id", "turn").agg(
        F.array_join(F.transform(own, lambda run: run["written"]), "\n").alias("own"),
        F.count_if(F.col("level") > 0).alias("n_quotes"),
        F.count_if(linked).alias("n_linked"),
        F.min(F.when(linked, F.struct("level", (-F.col("source")).alias("back")))).alias("answered"),
    )
    rows = messages.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), "role")
    same = F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_turn") == F.col("turn"))
    return rows.join(by_message, same, "left").select(
        F.col("_conv").alias("conv_id"),
        F.col("_turn").alias("turn"),
        "role",
        F.coalesce("own", F.lit("")).alias("text"),
        (-F.col("answered.back")).alias("reply_to"),
        F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
    )
