"""Candidate pairs of titles scored in blocks, without a row per candidate in any shuffle.

Titles that share a band of their signatures are candidates, and a large
bucket holds many times more pairs than titles. So titles are dealt into
blocks, and for every two blocks one task gets the bands and the raters of
both, finds the candidates and counts the raters that each pair shares.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.user_blocks import LEAST_BLOCKS, _column, _dealt, _joined, _meetings, _runs, _sides

# Tasks get these functions themselves, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A user who rated more titles of a block is looked up for each candidate instead of pairing these titles.
BULK = 1000


def _scored(left: pa.Table, right: pa.Table, ordered: bool, least: float) -> Iterator[list[np.ndarray]]:
    """Candidates between two blocks: ids of both titles, shared raters and all raters, a run of left titles at a time."""
    left, right = left.sort_by("item_id"), right.sort_by("value")
    items, value, band = (_column(left, c) for c in ("item_id", "value", "is_band"))
    others, ids = _column(right, "is_band"), np.unique(_column(right, "item_id"))
    v, first, count = np.searchsorted(ids, _column(right, "item_id")), np.zeros(len(items), int), np.zeros(len(items), int)
    titles, keys = {k: v[others == k] for k in (True, False)}, {k: _column(right, "value")[others == k] for k in (True, False)}
    for k in (True, False):
        first[band == k], count[band == k] = _meetings(value[band == k], keys[k])
    bulk = ~band & (count > BULK)
    found, count = count, np.where(bulk, 0, count)
    sizes = np.bincount(titles[False], minlength=len(ids))
    for run in _runs(items, count):
        mine, u = np.unique(items[run], return_inverse=True)

        def met(k: bool) -> np.ndarray:
            rows = band[run] == k
            a, b = _joined(first[run][rows], count[run][rows])
            return u[rows][a] * len(ids) + titles[k][b]

        wanted = np.unique(met(True))
        a, b = wanted // len(ids), wanted % len(ids)
        n_a, n_b = np.bincount(u[~band[run]], minlength=len(mine))[a], sizes[b]
        keep = np.minimum(n_a, n_b) / np.maximum(n_a, n_b) >= least
        if ordered:
            keep &= mine[a] < ids[b]
        wanted, a, b, total = wanted[keep], a[keep], b[keep], (n_a + n_b)[keep]
        pair, n = np.unique(met(False), return_counts=True)
        at = np.searchsorted(pair, wanted)
        common = np.where(np.append(pair, -1)[at] == wanted, np.append(n, 0)[at], 0)
        rows = np.flatnonzero(bulk[run])
        for user in np.unique(value[run][rows]):
            own = rows[value[run][rows] == user]
            start = first[run][own[0]]
            rated, also = np.zeros(len(mine), bool), np.zeros(len(ids), bool)
            rated[u[own]], also[titles[False][start : start + found[run][own[0]]]] = True, True
            common += rated[a] & also[b]
        keep = common / (total - common) >= least
        yield [c[keep] for c in (np.minimum(mine[a], ids[b]), np.maximum(mine[a], ids[b]), common, total - common)]


def scored_candidates(bands: DataFrame, interactions: DataFrame, min_jaccard: float | None = None, *, least_blocks: int = LEAST_BLOCKS) -> DataFrame:
    """Titles that share a band, once each: (item_a, item_b, n_common, jaccard), of at least ``min_jaccard`` if given."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, two = _sides(batches)
        for columns in _scored(low, high, not two, min_jaccard or 0.0):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_a", "item_b", "n_common", "n_any"])

    rows = interactions.select("item_id", F.col("user_id").alias("value"), F.lit(False).alias("is_band"))
    rows = rows.unionByName(bands.select("item_id", F.xxhash64("band", "band_key").alias("value"), F.lit(True).alias("is_band")))
    met = _dealt(rows, least_blocks, "item_id", "value").groupBy("low", "high").applyInArrow(scores, "item_a long, item_b long, n_common long, n_any long")
    return met.select("item_a", "item_b", "n_common", (F.col("n_common") / F.col("n_any")).alias("jaccard"))
