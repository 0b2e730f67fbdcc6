"""Dialogues told from the perspective of each of their speakers.

A conversation gives one training text per participant. In it that speaker is
the assistant, everybody else is a user with a name, and only the assistant's
messages count for the loss. System messages stay what they are in every
perspective. All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table

#: Turn numbers that one row covers; the text of longer conversations goes on in further rows.
PART_TURNS = 256

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a marker of the template."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(messages: Column, speaker: Column) -> Column:
    """A heading, never trained on, and a body for each message."""

    def both(message: Column) -> Column:
        own = message["speaker"] == speaker
        heading = (
            F.when(message["speaker"] == "system", F.lit("system"))
            .when(own, F.lit("assistant"))
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_plain(message["speaker"]), r"\s+", "_")))
        )
        return F.array(
            F.struct(F.concat(F.lit(START), heading, F.lit("\n")).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(_plain(message["text"]), F.lit(END + "\n")).alias("text"), own.alias("train")),
        )

    return F.flatten(F.transform(messages, both))


def speaker_perspectives(messages: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Each conversation as each speaker's training text, from rows of (conv_id, turn, role, text).

    Returns ``conv_id``, ``part``, ``speaker``, ``n_messages``, ``begin``, ``rendered`` and
    ``train_spans``: the half-open character ranges that the speaker said (with the
    end marker), which the loss counts.

    A long text is stored in several rows, so that none grows without bound: a part covers
    ``part_turns`` turn numbers. The parts of a speaker, joined in order, are the same text as the conversation rendered
    whole. ``begin`` is the part's place in it, and ``train_spans`` count from the start of the whole text.
    Every part has a row for each speaker of the conversation, also for those silent in it.
    Messages are ordered by turn, then speaker, then text; exact repeats of a
    message count once. A null role is the speaker 'unknown', a null text is
    empty. Messages without a turn form a part of their own (part null) after all others, and
    each message without a conversation id is a dialogue of its own.
    Conversations with system messages only have no speaker and give no row.
    """
    said = messages.select(
        F.col("conv_id"),
        F.floor(F.col("turn") / part_turns).alias("part"),
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("alone"),
        F.struct(F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")).alias("message"),
    )
    in_parts = lambda rows: rows.groupBy("conv_id", "part", "alone").agg(F.array_sort(F.collect_set("message")).alias("messages"))
    # Only conversations that go beyond the first part need more than their own part.
    long = messages.where("conv_id is not null").where(F.col("turn").isNull() | (F.col("turn") < 0) | (F.col("turn") >= part_turns)).select("conv_id").distinct()
    long_said = said.join(long, "conv_id", "left_semi")
    everybody = long_said.where("message.speaker != 'system'").groupBy("conv_id").agg(F.collect_set("message.speaker").alias("speakers"))
    lengths = in_parts(long_said).join(everybody, "conv_id").select("conv_id", "part", "messages", F.explode("speakers").alias("speaker")).select(
        "conv_id", "part", "speaker", F.length(F.array_join(_segments(F.col("messages"), F.col("speaker"))["text"], "")).cast("bigint").alias("length")
    )
    before = Window.partitionBy("conv_id", "speaker").orderBy(F.col("part").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    begins = lengths.withColumn("begin", F.coalesce(F.sum("length").over(before), F.lit(0).cast("bigint")))
    begins = begins.groupBy("conv_id", "part").agg(F.collect_list(F.struct("speaker", "begin")).alias("places")).select(F.col("conv_id").alias("of"), F.col("part").alias("of_part"), "places")
    parts = in_parts(said).join(begins, (F.col("conv_id") == F.col("of")) & F.col("part").eqNullSafe(F.col("of_part")), "left")
    own = F.array_distinct(F.filter(F.col("messages.speaker"), lambda s: s != "system"))
    places = F.coalesce("places", F.transform(own, lambda s: F.struct(s.alias("speaker"), F.lit(0).cast("bigint").alias("begin"))))
    views = parts.withColumn("place", F.explode(places)).select("conv_id", "part", "messages", "place.speaker", "place.begin")
    views = views.withColumn("segments", _segments(F.col("messages"), F.col("speaker")))
    ends = F.aggregate(
        F.transform("segments", lambda s: F.length(s["text"]).cast("bigint")),
        F.array(F.col("begin")),
        lambda sums, length: F.concat(sums, F.array(F.element_at(sums, -1) + length)),
    )
    spans = F.transform("segments", lambda s, i: F.when(s["train"], F.struct(F.get("ends", i).alias("begin"), F.get("ends", i + 1).alias("end"))))
    return views.withColumn("ends", ends).select(
        "conv_id", "part", "speaker", F.size("messages").alias("n_messages"), "begin",
        F.array_join("segments.text", "").alias("rendered"), F.filter(spans, lambda s: s.isNotNull()).alias("train_spans"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the folder's ``conversations``, from each speaker's perspective."""
    return speaker_perspectives(read_table(spark, folder, "conversations"))
