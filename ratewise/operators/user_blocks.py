"""Users compared in blocks: the sums behind their correlations without a row per pair in any shuffle.

Two users who share a title make a pair, and there are many times more pairs
than ratings. So not the pairs are shuffled but the ratings: users are dealt
into blocks, and for every two blocks one task gets the ratings of both, joins
them by title and sums up each pair of users. A rating travels once per block,
and the number of blocks follows the number of ratings, which bounds what a
task holds. Ratings travel packed, as compressed Parquet of many rows, so that the
copies for all blocks take little more room than the ratings themselves.
Within a task, a run of users is worked on at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.pairs import join_group_values

# Tasks get these functions themselves, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Blocks of users at least, so that there are enough pairs of blocks for many tasks.
LEAST_BLOCKS = 12
#: Ratings that a block holds, about.
BLOCK_RATINGS = 8_000_000
#: Rows that are packed at a time, about.
PACKED = 1_000_000
#: Co-ratings that a task holds at a time, about; a user's are never divided.
RUN = 1_000_000

SUMS = ("n_common", "sx", "sy", "sxx", "syy", "sxy")


def _dealt(rows: DataFrame, least_blocks: int, member: str = "user_id", other: str = "item_id") -> DataFrame:
    """Rows in packs (low, high, is_low, pack), each once for every pair of blocks that the block of its ``member``s is part of."""
    rows = rows.where(F.col(member).isNotNull() & F.col(other).isNotNull())
    blocks = rows.agg(F.greatest(F.lit(least_blocks), F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_RATINGS))).cast("int").alias("blocks"))
    # One key for all rows; as a literal it would turn the join into a nested loop.
    keyed = rows.withColumn("_all", F.pmod(F.xxhash64(member), F.lit(1)))
    known = join_group_values(keyed, F.broadcast(blocks.withColumn("_all", F.lit(0).cast("long"))), "_all", other)
    known = known.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks").cast("long")).cast("int")).drop("_all")
    # A member's rows are packed best together; those of a hot one are divided by adaptive execution.
    flags = [name for name, kind in rows.dtypes if kind == "boolean"]
    packs = known.hint("rebalance", F.col(member)).mapInArrow(lambda batches: _packs(batches, ["own", *flags, member, other]), "own int, blocks int, pack binary")
    met = packs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") <= F.col("other")).alias("is_low"), "pack")


def _packs(batches: Iterator[pa.RecordBatch], order: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each block as Parquet, about :data:`PACKED` rows of all blocks at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PACKED:
            yield _pack(pa.Table.from_batches(held), order)
            held = []
    if sum(map(len, held)):
        yield _pack(pa.Table.from_batches(held), order)


def _pack(table: pa.Table, order: list[str]) -> pa.RecordBatch:
    table = table.sort_by([(name, "ascending") for name in order])
    own, blocks = np.unique(_column(table, "own"), return_index=True), table["blocks"][0].as_py()
    rows, packs = table.drop_columns(["own", "blocks"]), []
    # Sorted ids lie close together, so their differences take few bits.
    ids = {field.name: "DELTA_BINARY_PACKED" for field in rows.schema if pa.types.is_integer(field.type)}
    for start, end in zip(own[1], np.append(own[1][1:], len(rows))):
        pack = pa.BufferOutputStream()
        pq.write_table(rows.slice(start, end - start), pack, compression="zstd", use_dictionary=[c for c in rows.column_names if c not in ids], column_encoding=ids)
        packs.append(pack.getvalue().to_pybytes())
    columns = [pa.array(own[0], pa.int32()), pa.array([blocks] * len(packs), pa.int32()), pa.array(packs, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["own", "blocks", "pack"])


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _meetings(items: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``items``, the first place in the sorted ``others`` that holds it, and how many do."""
    first = np.searchsorted(others, items, "left")
    return first, np.searchsorted(others, items, "right") - first


def _joined(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of both sides of a join whose matches :func:`_meetings` found."""
    before = np.cumsum(count) - count
    return np.repeat(np.arange(len(count)), count), np.arange(count.sum()) + np.repeat(first - before, count)


def _runs(users: np.ndarray, count: np.ndarray) -> Iterator[slice]:
    """Slices of the sorted ``users`` that hold whole users and about :data:`RUN` matches."""
    if len(users):
        last = np.flatnonzero(np.append(users[1:] != users[:-1], True))
        full = np.cumsum(count)[last] // RUN
        ends = last[np.append(full[1:] != full[:-1], True)] + 1
        yield from map(slice, np.append(0, ends[:-1]), ends)


def _pair_sums(x: np.ndarray, y: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of ``pair`` in order, and for each the :data:`SUMS` of its ``x`` and ``y``."""
    order = np.argsort(pair)
    pair, x, y = pair[order], x[order], y[order]
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    sums = [np.add.reduceat(v, starts) for v in (x, y, x * x, y * y, x * y)]
    return pair[starts], [np.diff(np.append(starts, len(pair))), *sums]


def _compared(left: pa.Table, right: pa.Table, scale: int | None) -> Iterator[tuple]:
    """The sums of every user of ``left`` with every user of ``right`` who shares a title, a run of left users at a time.

    Yields the run's first and last user, the number that stands for each pair
    in order, its sums, and the sorted ids of the right users: pair ``p`` is the
    left user at ``p // len(ids)`` of the run's users and the right one at ``p % len(ids)``.
    """
    value = (lambda t: _column(t, "rating")) if scale is None else (lambda t: np.floor(_column(t, "rating") * scale + 0.5).astype(np.int64))
    left, right = left.sort_by("user_id"), right.sort_by("item_id")
    ids, v = np.unique(_column(right, "user_id"), return_inverse=True)
    users, x, y = _column(left, "user_id"), value(left), value(right)
    first, count = _meetings(_column(left, "item_id"), _column(right, "item_id"))
    for run in _runs(users, count):
        a, b = _joined(first[run], count[run])
        if len(a):
            mine, u = np.unique(users[run], return_inverse=True)
            yield mine, ids, *_pair_sums(x[run][a], y[b], u[a] * len(ids) + v[b])


def _sides(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table, bool]:
    """The rows of the lower and of the higher block, and whether they are two."""
    sides: dict[bool, list[pa.Table]] = {True: [], False: []}
    for batch in batches:
        own = batch["low"][0] == batch["high"][0]
        for is_low, pack in zip(batch["is_low"].to_pylist(), batch["pack"]):
            sides[is_low].append(pq.read_table(pa.BufferReader(pack.as_buffer())))
    low, high = (pa.concat_tables(sides[k] or [sides[not k][0].slice(0, 0)]) for k in (True, False))
    return (low, low, False) if own else (low, high, True)


def co_rating_sums(train: DataFrame, *, rating_scale: int | None, least_blocks: int = LEAST_BLOCKS) -> DataFrame:
    """Every two users who share a title, the smaller id first, with the :data:`SUMS` of their ratings of shared titles."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, two = _sides(batches)
        for mine, ids, pair, found in _compared(low, high, rating_scale):
            u, v = mine[pair // len(ids)], ids[pair % len(ids)]
            keep = slice(None) if two else u < v
            turned = (u > v)[keep]
            n, sx, sy, sxx, syy, sxy = [s[keep] for s in found]
            u, v = u[keep], v[keep]
            swapped = [np.where(turned, q, p) for p, q in ((u, v), (v, u), (sx, sy), (sy, sx), (sxx, syy), (syy, sxx))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*swapped[:2], n, *swapped[2:], sxy)], names)

    number, names = "double" if rating_scale is None else "long", ["user_a", "user_b", *SUMS]
    schema = f"user_a long, user_b long, n_common long, {', '.join(f'{s} {number}' for s in SUMS[1:])}"
    rows = _dealt(train.select("user_id", "item_id", F.col("rating").cast("double")), least_blocks)
    return rows.groupBy("low", "high").applyInArrow(sums, schema)


def neighbor_sums(pairs: DataFrame, deviations: DataFrame, *, rating_scale: int | None, least_blocks: int = LEAST_BLOCKS) -> DataFrame:
    """For each requested (user_id, item_id), every other rater of the title who shares two titles with the user.

    Has the columns of ``pairs``, the rater's ``rating`` and ``deviation`` and the :data:`SUMS` of both users' ratings of shared titles.
    """

    def asked_of(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        requests = left.filter(left["asked"]).sort_by("user_id")
        askers, wanted = _column(requests, "user_id"), _column(requests, "item_id")
        left = left.filter(pc.and_(pc.invert(left["asked"]), pc.is_in(left["user_id"], requests["user_id"].combine_chunks())))
        right = right.filter(pc.invert(right["asked"])).sort_by("item_id")
        raters, titles = _column(right, "user_id"), _column(right, "item_id")
        v = np.unique(raters, return_inverse=True)[1]
        for mine, ids, pair, found in _compared(left, right, rating_scale):
            several = found[0] > 1
            pair, found = pair[several], [s[several] for s in found]
            part = slice(np.searchsorted(askers, mine[0], "left"), np.searchsorted(askers, mine[-1], "right"))
            r, b = _joined(*_meetings(wanted[part], titles))
            u = np.searchsorted(mine, askers[part])
            met = np.where(mine[u] == askers[part], u * len(ids), -len(ids) - 1)[r] + v[b]
            at = np.searchsorted(pair, met)
            known = np.flatnonzero((askers[part][r] != raters[b]) & (np.append(pair, -len(ids) - 2)[at] == met))
            r, b, at = r[known], b[known], at[known]
            rows = right.select(["rating", "deviation"]).take(b).combine_chunks()
            columns = [pa.array(c) for c in (raters[b], *[s[at] for s in found])]
            asked = requests.select(list(asked_columns)).take(part.start + r).combine_chunks()
            yield from pa.table([*asked.columns, *columns, rows["rating"], rows["deviation"]], names).to_batches()

    def neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, two = _sides(batches)
        yield from asked_of(low, high)
        if two:
            yield from asked_of(high, low)

    asked_columns = {"user_id": "long", "item_id": "long"} | {name: kind for name, kind in pairs.dtypes if name not in ("user_id", "item_id")}
    number, names = "double" if rating_scale is None else "long", [*asked_columns, "neighbor_id", *SUMS, "rating", "deviation"]
    schema = f"{', '.join(f'`{c}` {kind}' for c, kind in asked_columns.items())}, neighbor_id long, n_common long, {', '.join(f'{s} {number}' for s in SUMS[1:])}, rating double, deviation double"
    nothing = F.lit(None).cast("double")
    requested = pairs.select(*asked_columns, nothing.alias("rating"), nothing.alias("deviation"), F.lit(True).alias("asked"))
    rated = deviations.select("user_id", "item_id", F.col("rating").cast("double"), F.col("deviation").cast("double"), F.lit(False).alias("asked"))
    return _dealt(rated.unionByName(requested, allowMissingColumns=True), least_blocks).groupBy("low", "high").applyInArrow(neighbors, schema)
