"""Chat transcripts: dropping snapshots of longer ones, and rendering.

Logs often store a conversation again after every turn.  A running hash over
each conversation's turns identifies every prefix of it, so a conversation
that equals a prefix of another is found by an anti-join on hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that are summed, sorted and rendered together.
BLOCK = 1024


def _sums() -> list[Column]:
    """Rows and the sums of both halves of their hashes, which no long overflows."""
    low, high = F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("digest", 32)
    return [F.count("*").alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high")]


def turn_prefixes(rows: DataFrame) -> DataFrame:
    """The running hash of every conversation after each of its turns.

    A long conversation is summed in blocks of turn numbers, whose totals are
    then carried on, so that no task has to sort all of it.
    """
    turns = rows.groupBy("conv_id", "turn", F.floor(F.col("turn") / BLOCK).alias("block")).agg(*_sums())
    names = ("n", "low", "high")
    within = Window.partitionBy("conv_id", "block").orderBy("turn")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in names])
    carried = blocks.select("conv_id", "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in names])
    return (
        turns.select("conv_id", "turn", "block", *[F.sum(c).over(within).alias(c) for c in names])
        .join(carried, ["conv_id", "block"])
        .select("conv_id", "turn", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in names])
    )


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """The ids of conversations that are not the beginning of a longer one.

    Of equal conversations the one with the smallest ``conv_id`` stays.  Turns
    without a number come last; repeated rows count as often as they occur.
    Rows without a ``conv_id`` belong to no conversation.
    """
    rows = _numbered(chats).select(
        "conv_id", "turn", F.xxhash64("turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias("digest")
    )
    key = ["n", "low", "high"]
    whole = rows.groupBy("conv_id").agg(*_sums()).groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    prefixes = turn_prefixes(rows)
    totals = rows.groupBy("conv_id").agg(F.max("turn").alias("last_turn"))
    begun = prefixes.join(totals, "conv_id").where(F.col("turn") < F.col("last_turn")).select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id")


def _numbered(chats: DataFrame) -> DataFrame:
    turn = F.coalesce(chats["turn"].cast("bigint"), F.lit(2**62))
    return chats.select(chats["conv_id"], turn.alias("turn"), chats["role"], chats["text"]).where("conv_id is not null")


def render(chats: DataFrame) -> DataFrame:
    """Maximal conversations as marked-up text, one row for each block of turns.

    Returns ``conv_id``, ``part`` (0 unless the conversation has turn numbers of
    1,024 or more), ``turns`` and ``text``; a conversation's text is that of its
    parts one after the other.  Turns are in order of their number, then role
    and text.  A null role is shown as ``user`` and a null text as empty.  In
    roles and texts ``<|`` becomes ``< |``, and a role is one line, so that no turn can forge
    or close another one.  An
    empty table gives no rows; other columns are not read.
    """
    role, text = (F.replace(F.coalesce(c, F.lit(default)), F.lit("<|"), F.lit("< |")) for c, default in (("role", "user"), ("text", "")))
    shown = F.concat(F.lit("<|im_start|>"), F.translate(role, "\r\n", "  "), F.lit("\n"), text, F.lit("<|im_end|>\n"))
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "shown")))
    return (
        _numbered(chats)
        .join(maximal_conversations(chats), "conv_id", "left_semi")
        .withColumn("shown", shown)
        .groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("part"))
        .agg(F.count("*").alias("turns"), F.array_join(turns["shown"], "").alias("text"))
    )
