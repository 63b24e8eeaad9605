"""Chat formatting of logged conversations, without cumulative snapshots.

Chat logs often store a conversation again after every turn, so most records are
beginnings of longer ones. A rolling hash over the turns gives every beginning
of every conversation a key; a conversation whose whole hash equals a longer
one's beginning is dropped, and of equal conversations the least id stays. The
rest are rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in one rendered part, and in one step of the rolling hash.
BLOCK = 512
MARKER = r"<\|(im_start|im_end)\|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``n`` and ``prefix``: the number of turns up to each one and
    the hash of them all.

    A turn's own hash includes its place, so the running XOR depends on order but not on
    how the log numbers its turns. Places and hashes run within blocks of :data:`BLOCK`
    turn numbers, then over the blocks' totals, so a conversation of any length is
    spread over tasks.
    """
    block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    starts = sizes.select("conv_id", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("n_before"))
    placed = turns.join(starts, ["conv_id", "block"]).withColumn("n", F.col("n_before") + F.row_number().over(block))
    keyed = placed.withColumn("own", F.xxhash64("n", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    sums = keyed.groupBy("conv_id", "block").agg(F.bit_xor("own").alias("sum"))
    before = sums.select("conv_id", "block", F.coalesce(F.bit_xor("sum").over(earlier), F.lit(0)).alias("before"))
    running = Window.partitionBy("conv_id", "block").orderBy("n")
    return keyed.join(before, ["conv_id", "block"]).select(
        "conv_id", "block", "turn", "role", "text", "n",
        F.col("before").bitwiseXOR(F.bit_xor("own").over(running)).alias("prefix"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that begin no longer one, one of equals."""
    prefixes = turn_prefixes(turns).select("conv_id", "n", "prefix")
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("n", "prefix")).alias("whole")).select("conv_id", "whole.*")
    longest = prefixes.join(whole.select("conv_id", F.col("n").alias("length")), "conv_id")
    begun = longest.where("n < length").select("n", "prefix").distinct()
    return whole.groupBy("n", "prefix").agg(F.min("conv_id").alias("conv_id")).join(begun, ["n", "prefix"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, text`` of every maximal conversation.

    ``turns`` has ``conv_id, turn, role, text``. Each turn is rendered as
    ``<|im_start|>role``, its text and ``<|im_end|>``; markers within a text get spaces,
    so that no text can end its turn. A conversation is one row
    per :data:`BLOCK` turn numbers, ``part`` counting from 0, so long ones stay
    whole over several rows. Rows equal in all four columns count once; different
    rows with the same turn number follow each other by role, then text. A null
    role is rendered as ``user``, a null text as empty, a null turn number counts
    as 0. Rows with a null ``conv_id`` belong to no conversation and are left out.
    """
    turns = (
        turns.select("conv_id", F.coalesce("turn", F.lit(0)).cast("bigint").alias("turn"), "role", "text")
        .where("conv_id is not null").distinct()
        .withColumn("block", F.floor(F.col("turn") / BLOCK))
    )
    told = lambda c, empty: F.regexp_replace(F.coalesce(c, F.lit(empty)), MARKER, "<| $1 |>")
    rendered = F.concat(F.lit("<|im_start|>"), told("role", "user"), F.lit("\n"), told("text", ""), F.lit("<|im_end|>\n"))
    return (
        turns.join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id", F.col("block").alias("part"))
        .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("turn", "role", "text", rendered.alias("shown")))).alias("shown"))
        .select("conv_id", "part", "n_turns", F.array_join("shown.shown", "").alias("text"))
    )
