"""Turn logged conversations into training texts, each conversation once.

Chat systems log a growing conversation again and again, so most logs are the
beginning of a longer one.  A running hash over the turns stands for each
beginning, and a log whose whole hash is a beginning of another is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, at, role, text) of conversations that no longer one begins with.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number,
    then by role and text; exact repeats of a turn count once, and turns without
    a conversation are left out.  Of equal conversations the one with the
    smallest id stays.
    """
    said = turns.filter("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = said.withColumn("at", F.row_number().over(ordered))
    # The XOR of hashes that include the place identifies the turns so far in their order.
    mark = lambda salt: F.xxhash64(F.lit(salt), "at", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    last = F.lead("at").over(Window.partitionBy("conv_id").orderBy("at")).isNull()
    begun = placed.select("conv_id", "at", F.bit_xor(mark(1)).over(so_far).alias("x"), F.bit_xor(mark(2)).over(so_far).alias("y"), last.alias("last"))
    whole = begun.filter("last").groupBy("at", "x", "y").agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(begun.filter("not last").select("at", "x", "y").distinct(), ["at", "x", "y"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi").select("conv_id", "at", "role", "text")


def format_chats(turns: DataFrame, start: str = "<|{role}|>\n", end: str = "\n<|end|>\n") -> DataFrame:
    """One row (conv_id, n_turns, chat) for each conversation that longest_conversations keeps.

    Each turn is its text between ``start``, with the role put in, and ``end``.
    A null role is written as unknown, a null text as empty.
    """
    before, after = start.split("{role}")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(after), F.coalesce("text", F.lit("")), F.lit(end))
    lines = longest_conversations(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", line.alias("line")))).alias("lines"))
    return lines.select("conv_id", F.size("lines").cast("long").alias("n_turns"), F.array_join("lines.line", "").alias("chat"))
