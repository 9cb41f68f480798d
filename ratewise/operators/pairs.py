"""Unordered pairs of members that share a group, with hot groups split.

Co-ratings (users sharing a title), LSH candidates (titles sharing a bucket)
and exact Jaccard (titles sharing a user) all enumerate the unordered pairs
within a group. A plain self-join on the group key sends a whole group to one
task, so one hot title, bucket or bulk account turns a quadratic amount of
work into a single straggler.

:func:`pairs_within_groups` splits every group whose size exceeds
``block_size`` into ``b = ceil(n / block_size)`` hash blocks and joins block
``i`` with block ``j`` for ``i <= j`` under the key ``(group, i, j)``. Each
member row is replicated ``b + 1`` times, each block pair becomes its own join
key, and every unordered pair is produced exactly once: within a block by
``member_a < member_b``, across blocks by the block order. Groups at or below
``block_size`` keep ``b = 1`` and behave like an ordinary self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1024
#: Tasks over which the rows of a large group are spread while they learn its size.
SALTS = 64
#: Copies of a group's values where every group, large or small, has them.
SPREAD = 16


def group_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Members per group; a partial aggregate, so hot groups combine map-side."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_group_n"))


def _salt(member, n: int = SALTS) -> Column:
    """A number below ``n`` by which the rows of one group are spread."""
    return F.pmod(F.xxhash64(member, F.lit(1)), F.lit(n)).cast("long")


def _every_salt(n: int = SALTS) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def join_group_values(rows: DataFrame, values: DataFrame, key: str, member: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key``.

    A plain join sends all rows of a key to one task. Here ``member``, a column
    that differs within a group, spreads them over :data:`SPREAD` tasks, each of
    which gets its own copy of the key's values.
    """
    copies = values.withColumn("_salt", _every_salt(SPREAD))
    return rows.withColumn("_salt", _salt(member, SPREAD)).join(copies, [key, "_salt"], how).drop("_salt")


def pairs_across(left: DataFrame, right: DataFrame, key: str, left_member: str, right_member: str, *, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every row of ``left`` with every row of ``right`` that has its ``key``, large groups in blocks.

    A group with more than ``block_size`` rows on a side is cut into blocks of
    about that size by a hash of the side's member column, and every block of
    one side meets every block of the other as a join key of its own.
    """
    sides = [left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r")), right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"))]
    blocks = sides[0].union(sides[1]).groupBy(key).agg(*[F.ceil(F.sum(c) / F.lit(block_size)).cast("int").alias(c) for c in ("_l", "_r")])
    blocks = blocks.where("_l > 1 or _r > 1").select(key, *[F.greatest(F.lit(1), c).alias(c) for c in ("_l", "_r")])
    blocks = blocks.withColumn("_salt", _every_salt())

    def placed(side: DataFrame, member: str, own: str, other: str) -> DataFrame:
        found = side.withColumn("_salt", _salt(member)).join(blocks, [key, "_salt"], "left")
        own_block = F.pmod(F.xxhash64(member), F.coalesce(own, F.lit(1)).cast("long")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return found.select(*side.columns, own_block.alias(f"{own}_block"), every.alias(f"{other}_block"))

    return placed(left, left_member, "_l", "_r").join(placed(right, right_member, "_r", "_l"), [key, "_l_block", "_r_block"]).drop("_l_block", "_r_block")


def pairs_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    payload_cols: Sequence[str] = (),
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    suffixes: tuple[str, str] = ("_a", "_b"),
    pair_filter=None,
) -> DataFrame:
    """Every unordered pair ``member_a < member_b`` of members sharing a group.

    ``df`` must hold each (group, member) once. The result has the group
    columns, ``<member>_a`` and ``<member>_b`` (smaller id first) and each
    payload column twice, suffixed ``_a``/``_b`` to follow its member.
    ``pair_filter(a, b)`` may add a symmetric condition on the two sides'
    payload columns (given as dicts of columns); it is evaluated inside the
    join so that rejected pairs are never materialised.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    group_cols = list(group_cols)
    payload_cols = list(payload_cols)
    sa, sb = suffixes
    # Only groups that need blocks have a size here, once per salt, so that the
    # rows of a hot group meet it in many tasks.
    sizes = group_sizes(df, group_cols).where(F.col("_group_n") > block_size)
    sizes = sizes.withColumn("_salt", _every_salt())
    blocked = (
        df.withColumn("_salt", _salt(member_col))
        .join(sizes, [*group_cols, "_salt"], "left")
        .withColumn("_group_n", F.coalesce("_group_n", F.lit(1)))
        .withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_group_n") / F.lit(block_size))).cast("int"))
        .withColumn("_blk", F.pmod(F.xxhash64(F.col(member_col)), F.col("_nb").cast("long")).cast("int"))
    )
    keep = group_cols + [member_col] + payload_cols
    left = blocked.select(
        *keep, F.col("_blk").alias("_blk_a"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_blk_b"),
    )
    right = blocked.select(
        *keep, F.col("_blk").alias("_blk_b"),
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_blk_a"),
    )
    l = left.alias("l")
    r = right.alias("r")
    cond = [F.col(f"l.{g}") == F.col(f"r.{g}") for g in group_cols]
    cond += [F.col("l._blk_a") == F.col("r._blk_a"), F.col("l._blk_b") == F.col("r._blk_b")]
    lm, rm = F.col(f"l.{member_col}"), F.col(f"r.{member_col}")
    # Within one block each pair once by member order; across blocks any order.
    order_ok = (F.col("l._blk_a") < F.col("l._blk_b")) | (lm < rm)
    join_cond = cond[0]
    for c in cond[1:]:
        join_cond = join_cond & c
    join_cond = join_cond & order_ok & (lm != rm)
    if pair_filter is not None:
        la = {c: F.col(f"l.{c}") for c in payload_cols + [member_col]}
        ra = {c: F.col(f"r.{c}") for c in payload_cols + [member_col]}
        join_cond = join_cond & pair_filter(la, ra)
    joined = l.join(r, join_cond, "inner")
    l_first = lm < rm
    out: list[Column] = [F.col(f"l.{g}").alias(g) for g in group_cols]
    out.append(F.when(l_first, lm).otherwise(rm).alias(f"{member_col}{sa}"))
    out.append(F.when(l_first, rm).otherwise(lm).alias(f"{member_col}{sb}"))
    for p in payload_cols:
        lp, rp = F.col(f"l.{p}"), F.col(f"r.{p}")
        out.append(F.when(l_first, lp).otherwise(rp).alias(f"{p}{sa}"))
        out.append(F.when(l_first, rp).otherwise(lp).alias(f"{p}{sb}"))
    return joined.select(*out)
