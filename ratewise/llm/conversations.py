"""Logged conversations as training text, without the snapshots that longer logs repeat.

A chat service that logs the whole conversation after every turn stores each one
many times over. Every turn gets a hash of all that was said up to it. The last
such hash of a snapshot equals an inner one of the longer log, so an anti-join
leaves the longest. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.sources.storage import stored
from ratewise.sources.tables import read_table

#: Turns are hashed and rendered in blocks of this many turn numbers, which are then joined.
TURNS_PER_BLOCK = 1024


def _turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their block; a null turn number comes first, null role and text are empty."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return conversations.select("conv_id", turn.alias("turn"), F.floor(turn / TURNS_PER_BLOCK).alias("block"), role, text).distinct()


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of conversations that are no beginning of a longer one.

    Of equal conversations the one with the least conv_id stays. Repeated rows
    count once. Rows without conv_id belong to no conversation and are left out.
    """
    # Two independent 64-bit hashes of a turn; XOR over turns gives the hash of a beginning.
    hashes = [F.xxhash64(F.lit(seed), "turn", "role", "text") for seed in (1, 2)]
    turns = _turns(conversations.where("conv_id is not null")).withColumns({"h1": hashes[0], "h2": hashes[1]})
    turns = turns.groupBy("conv_id", "block", "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count("*").alias("n"))
    turns = stored(turns, "turns")
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"), F.max("turn").alias("last"), F.sum("n").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    blocks = blocks.select(
        "conv_id",
        "block",
        F.coalesce(F.bit_xor("b1").over(before), F.lit(0)).alias("b1"),
        F.coalesce(F.bit_xor("b2").over(before), F.lit(0)).alias("b2"),
        F.max("last").over(whole).alias("last"),
        F.sum("n").over(whole).alias("n_turns"),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    within = turns.select("conv_id", "block", "turn", F.bit_xor("h1").over(so_far).alias("h1"), F.bit_xor("h2").over(so_far).alias("h2"))
    beginnings = within.join(stored(blocks, "blocks"), ["conv_id", "block"]).select(
        "conv_id", "n_turns", (F.col("turn") == F.col("last")).alias("ends"), F.col("h1").bitwiseXOR(F.col("b1")).alias("h1"), F.col("h2").bitwiseXOR(F.col("b2")).alias("h2")
    )
    beginnings = stored(beginnings, "beginnings")
    longest = beginnings.where("ends").groupBy("h1", "h2").agg(F.min(F.struct("conv_id", "n_turns")).alias("first"))
    return longest.join(beginnings.where("not ends").select("h1", "h2").distinct(), ["h1", "h2"], "left_anti").select("first.*")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as text: (conv_id, n_turns, text), one row each.

    Each turn reads ``<|role|>``, a line break, its text and another line break.
    Turns that share a number are ordered by role and text.
    """
    kept = stored(maximal_conversations(conversations), "kept").select("conv_id", "n_turns")
    turn = F.struct("turn", "role", "text")
    blocks = _turns(conversations).join(kept, "conv_id").groupBy("conv_id", "n_turns", "block").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n"))), "")
    blocks = blocks.select("conv_id", "n_turns", F.struct("block", text.alias("text")).alias("part"))
    parts = F.sort_array(F.collect_list("part"))
    return blocks.groupBy("conv_id", "n_turns").agg(F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text"))


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All maximal conversations, rendered."""
    return render_conversations(read_table(spark, data_dir, "conversations"))
