"""Training dialogues from the view of each participant.

A dialogue of several parties gives one example per participant: that speaker
is the assistant, everyone else is a named user, and only the assistant's own
words count in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in one row.  Longer dialogues come in parts, so no row grows with its dialogue.
TURNS_PER_PART = 256
#: A later part begins with this many turns of the part before it, as context.
CONTEXT_TURNS = 32
OPEN, CLOSE = "<|", "|>"


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", instructions: str = "system",
                 turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per dialogue, part and participant who speaks in that part.

    ``messages`` holds role, name and content of each turn, ``rendered`` the
    whole part as text, and ``trained`` the spans of it (code points, end
    exclusive) that the participant wrote, closing mark included.  Turns are
    ordered by number, then speaker and text; exact repeats of a turn count
    once.  A null or blank speaker is called ``unknown``, a null text is empty,
    and turns without a number form a part of their own, numbered -1.
    ``instructions`` names the speaker whose turns stay system messages and who
    is no participant; a part that holds nothing else gives no row.  A later
    part begins with the latest of these turns before it and with the last
    ``CONTEXT_TURNS`` turn numbers of the part before it, none of them trained.
    """
    who = F.trim(F.coalesce(F.col(speaker).cast("string"), F.lit("")))
    lines = turns.select(
        F.col(conversation).alias("conversation"),
        F.coalesce(F.floor(F.col(turn) / turns_per_part), F.lit(-1)).cast("int").alias("part"),
        F.struct(F.col(turn).alias("turn"), F.when(who == "", "unknown").otherwise(who).alias("name"),
                 F.coalesce(F.col(text), F.lit("")).alias("content"), F.lit(True).alias("own")).alias("line"))
    lines = lines.unionByName(_turns_before(lines, turns_per_part)).unionByName(_instructions_before(lines, instructions))
    parts = lines.groupBy("conversation", "part").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    speakers = F.array_distinct(F.transform(F.filter("lines", lambda line: line["own"] & (line["name"] != instructions)),
                                            lambda line: line["name"]))
    views = parts.select("conversation", "part", "lines", F.explode(speakers).alias("assistant"))
    messages = F.transform("lines", lambda line: F.struct(
        F.when(line["name"] == F.col("assistant"), "assistant").when(line["name"] == instructions, "system")
        .otherwise("user").alias("role"), line["name"].alias("name"), line["content"].alias("content"), line["own"].alias("own")))
    told = views.select("conversation", "part", "assistant", messages.alias("messages"))
    return told.select(F.col("conversation").alias(conversation), "part", "assistant",
                       F.transform("messages", lambda m: m.dropFields("own")).alias("messages"),
                       F.array_join(F.transform("messages", lambda m: F.concat(_heading(m), _body(m))), "")
                       .alias("rendered"), _trained("messages").alias("trained"))


def _as_context(line: Column) -> Column:
    return line.withField("own", F.lit(False)).alias("line")


def _turns_before(lines: DataFrame, turns_per_part: int) -> DataFrame:
    """The last turns of each part, for the part after it."""
    left = (F.col("part") + 1) * turns_per_part - F.col("line")["turn"]
    return lines.where(left <= min(CONTEXT_TURNS, turns_per_part)) \
        .select("conversation", (F.col("part") + 1).alias("part"), _as_context(F.col("line")))


def _instructions_before(lines: DataFrame, instructions: str) -> DataFrame:
    """The latest instructions before each later part."""
    numbered = lines.where(F.col("line")["turn"].isNotNull() & ((F.col("part") > 0) | (F.col("line")["name"] == instructions)))
    long = numbered.where("part > 0").select(F.col("conversation").alias("long")).distinct()
    latest = numbered.join(long, F.col("conversation").eqNullSafe(F.col("long")), "left_semi") \
        .groupBy("conversation", "part").agg(F.max(F.when(F.col("line")["name"] == instructions, F.col("line"))).alias("line"))
    before = Window.partitionBy("conversation").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return latest.select("conversation", "part", F.last("line", ignorenulls=True).over(before).alias("line")) \
        .where("line is not null").select("conversation", "part", _as_context(F.col("line")))


def _heading(message: Column) -> Column:
    named = F.when(message["role"] == "user", F.concat(F.lit("user name="), _plain(message["name"]))) \
        .otherwise(message["role"])
    return F.concat(F.lit(OPEN), named, F.lit(CLOSE + "\n"))


def _body(message: Column) -> Column:
    return F.concat(_plain(message["content"]), F.lit(f"{OPEN}end{CLOSE}\n"))


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a mark of the template."""
    return F.replace(text, F.lit(OPEN), F.lit("< |"))


def _trained(messages: str) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(_heading(message))
        end = begin + F.length(_body(message))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when((message["role"] == "assistant") & message["own"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(messages, start, step, lambda state: state["spans"])
