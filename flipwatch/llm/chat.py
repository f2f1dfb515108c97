"""Dialogues from every participant's point of view, with training masks.

For each participant a dialogue is rendered once: that speaker's turns become the
assistant's, all other speakers become named users, and only the assistant's words
are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that steer a dialogue but take no part in it.
DIRECTING_ROLES = ("system",)


def escaped(content: Column) -> Column:
    """``content`` with a backslash more in each ``<|``, so that it can't pass for a marker of the format."""
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def perspectives(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """One row per conversation, participant and part of the dialogue.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  A part trains the
    turns numbered ``part * part_turns`` up to the next part, so dialogues of any
    length stay in bounded rows.  Before them it shows, untrained, the turns of the part
    before and the instructions that stand in the first part.  Columns: ``conv_id``, ``speaker``,
    ``part``, ``messages`` (turn, role, name, content, trained), ``rendered`` text and
    ``spans`` (first character from 0 and length of each trained content).  In ``rendered``,
    contents and names are escaped where they hold markers of the format.

    Null texts are empty; a null role is an unnamed user and no participant; null
    turns form part -1; rows repeated in full count once.  A dialogue without
    participants gives no rows.
    """
    who = (
        turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*DIRECTING_ROLES))
        .select("conv_id", F.col("role").alias("speaker")).distinct()
    )
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1))
    parts = (
        turns.groupBy("conv_id", part.alias("part"))
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text")))).alias("said"))
    )

    def directs(t):
        return F.coalesce(t["role"].isin(*DIRECTING_ROLES), F.lit(False))

    before = parts.select(F.col("conv_id").alias("before_id"), (F.col("part") + 1).alias("next"), F.col("said").alias("earlier"))
    opening = (
        parts.select(F.col("conv_id").alias("opening_id"), "part", F.filter("said", directs).alias("instructions"))
        .groupBy("opening_id").agg(F.min("part").alias("first"), F.min_by("instructions", "part").alias("instructions"))
    )
    none = F.array().cast(parts.schema["said"].dataType)
    told = F.when(F.col("part") > F.col("first") + F.when(F.col("earlier").isNull(), 0).otherwise(1), F.col("instructions"))
    parts = (
        parts.join(before, parts["conv_id"].eqNullSafe(before["before_id"]) & (parts["part"] == before["next"]), "left")
        .join(opening, parts["conv_id"].eqNullSafe(opening["opening_id"]), "left")
        .select("conv_id", "part", "said", F.concat(F.coalesce(told, none), F.coalesce("earlier", none)).alias("shown"))
    )

    def message(is_new):
        def build(t):
            own = t["role"].eqNullSafe(F.col("speaker"))
            return F.struct(
                t["turn"].alias("turn"),
                F.when(own, "assistant").when(directs(t), t["role"]).otherwise("user").alias("role"),
                F.when(~own & ~directs(t), t["role"]).alias("name"),
                t["text"].alias("content"),
                (own & F.lit(is_new)).alias("trained"),
            )
        return build

    def head(m):
        name = F.regexp_replace(m["name"], r"[\p{Cntrl}<|>]", "_")
        return F.concat(F.lit("<|"), m["role"], F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("|>\n"))

    tail = "\n<|end|>\n"
    seen = parts.join(who, parts["conv_id"].eqNullSafe(who["conv_id"])).select(
        parts["conv_id"], "speaker", "part",
        F.concat(F.transform("shown", message(False)), F.transform("said", message(True))).alias("messages"))
    pieces = seen.withColumn("written", F.transform("messages", lambda m: F.struct(
        head(m).alias("head"), escaped(m["content"]).alias("content"), m["trained"].alias("trained"))))
    # Each message adds its own length to the running position.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state, m):
        first = state["at"] + F.length(m["head"])
        span = F.struct(first.alias("start"), F.length(m["content"]).alias("length"))
        return F.struct(
            (first + F.length(m["content"]) + len(tail)).alias("at"),
            F.when(m["trained"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    rendered = F.array_join(F.transform("written", lambda m: F.concat(m["head"], m["content"], F.lit(tail))), "")
    return pieces.select("conv_id", "speaker", "part", "messages", rendered.alias("rendered"),
                         F.aggregate("written", start, add, lambda s: s["spans"]).alias("spans"))
