"""Stretches of words that repeat with a period, found in a grammar of the text.

A run is a stretch of words whose smallest period is q (words q apart are equal),
that holds at least four periods and six words, and that cannot be extended at
either end. Every three words in a row within a run occur three times or more in
the text, so stretches without such triples are set aside first, whole texts at a
time. The words left are compressed by Re-Pair: the most frequent pair of neighbours
becomes a new symbol until no pair repeats. A repeated passage is then one symbol,
and the runs across the middle of a symbol are computed once, however often it
occurs. They are carried to all places where the symbol stands and merged there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import hash_words, mix, slices

LEAST_PERIODS = 4
LEAST_WORDS = 6

Interval = tuple[int, int, int]  # first word, word after the last, period


def re_pair(symbols: list[int], fresh: int) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol until no pair repeats.

    New symbols count from ``fresh``. Of equally frequent pairs the oldest goes first,
    which keeps the grammar shallow. Returns the last sequence and each new symbol's pair.
    """
    symbols = list(symbols)
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    places: dict[tuple[int, int], list[int]] = {}
    for at, pair in enumerate(zip(symbols, symbols[1:])):
        places.setdefault(pair, []).append(at)
    queue = [(-len(found), age, pair) for age, (pair, found) in enumerate(places.items()) if len(found) > 1]
    heapify(queue)
    ages, rules = len(places), {}
    while queue:
        expected, age, (left, right) = heappop(queue)
        found, last = [], -1
        for at in places[left, right]:
            # Places taken by other symbols since, and pairs that overlap in a a a, do not count.
            if at > last and symbols[at] == left and after[at] < end and symbols[after[at]] == right:
                found.append(at)
                last = after[at] if left == right else at
        if len(found) < -expected:
            if len(found) > 1:
                heappush(queue, (-len(found), age, (left, right)))
            continue
        for at in found:
            gone = after[at]
            symbols[at], symbols[gone] = fresh, -1
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
        new: dict[tuple[int, int], list[int]] = {}
        last = -1
        for at in found:
            for start in (before[at], at):
                if start > last and after[start] < end:
                    new.setdefault((symbols[start], symbols[after[start]]), []).append(start)
                    last = start
        for pair, starts in new.items():
            if len(starts) > 1:
                places[pair] = starts
                heappush(queue, (-len(starts), ages, pair))
                ages += 1
        rules[fresh] = left, right
        fresh += 1
    return [symbol for symbol in symbols if symbol >= 0], rules


def runs_across(words: np.ndarray, middle: int) -> list[Interval]:
    """Runs within ``words`` that hold the words on both sides of ``middle``."""
    if len(words) < LEAST_WORDS:
        return []
    # Such a run has two periods on one side of the middle, so its two middle words recur one period away.
    last = middle - 1
    again = np.flatnonzero(words[:-1] == words[last])
    again = again[words[again + 1] == words[middle]]
    again = again[(again != last) & (np.abs(again - last) <= len(words) // LEAST_PERIODS)]
    found: dict[tuple[int, int], int] = {}
    for at in again[np.argsort(np.abs(again - last), kind="stable")].tolist():
        first, second = min(at, last), max(at, last)
        period = second - first
        if any(start <= first and second < end and period % q == 0 for (start, end), q in found.items()):
            continue  # a known run, seen at a multiple of its period
        breaks = np.flatnonzero(words[:-period] != words[period:])
        cut = int(np.searchsorted(breaks, first))
        start = int(breaks[cut - 1]) + 1 if cut else 0
        end = (int(breaks[cut]) if cut < len(breaks) else len(words) - period) + period
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period) and start < middle < end:
            found.setdefault((start, end), period)
    return [(start, end, period) for (start, end), period in found.items()]


def _maximal(runs: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Intervals of one period that lie in no other."""
    starts, ends = np.concatenate(runs, axis=1)
    order = np.lexsort((-ends, starts))
    starts, ends = starts[order], ends[order]
    before = np.concatenate([[-1], np.maximum.accumulate(ends)[:-1]])
    new = ends > before
    return zip(starts[new].tolist(), ends[new].tolist())


def find_runs(words: np.ndarray) -> list[Interval]:
    """All runs of a sequence of word ids, which count from 0, by start and period."""
    fresh = int(words.max(initial=0)) + 1
    sequence, rules = re_pair(words.tolist(), fresh)
    fresh += len(rules)
    while len(sequence) > 1:  # what Re-Pair leaves is joined in a balanced tree
        joined = []
        for pair in zip(sequence[::2], sequence[1::2]):
            rules[fresh] = pair
            joined.append(fresh)
            fresh += 1
        sequence = joined + sequence[len(joined) * 2 :]
    size: dict[int, int] = {}
    for symbol, (left, right) in rules.items():
        size[symbol] = size.get(left, 1) + size.get(right, 1)
    first = {sequence[0]: 0} if sequence else {}
    for symbol in reversed(rules):
        left, right = rules[symbol]
        first[left], first[right] = first[symbol], first[symbol] + size.get(left, 1)
    across = {}
    for symbol, (left, right) in rules.items():
        runs = runs_across(words[first[symbol] : first[symbol] + size[symbol]], size.get(left, 1))
        if runs or left in across or right in across:
            across[symbol] = runs
    places = defaultdict(list, {symbol: [np.zeros(1, np.int64)] for symbol in sequence})
    found: dict[int, list[np.ndarray]] = defaultdict(list)
    for symbol in reversed(across):
        at = np.concatenate(places.pop(symbol))
        for start, end, period in across[symbol]:
            found[period].append(np.stack([at + start, at + end]))
        left, right = rules[symbol]
        if left in across:
            places[left].append(at)
        if right in across:
            places[right].append(at + size.get(left, 1))
    return sorted(((start, end, period) for period, runs in found.items() for start, end in _maximal(runs)), key=lambda run: (run[0], run[2]))


def _stretches(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Row, first word and word after the last of each stretch whose triples of words all occur three times in their text."""
    words = hash_words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    if len(row) < LEAST_WORDS:
        return
    hashes = words.hashes + mix(row.astype(np.uint64) + np.uint64(1))
    triples = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    _, of, counts = np.unique(triples, return_inverse=True, return_counts=True)
    frequent = (row[:-2] == row[2:]) & (counts[of] >= 3)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], frequent, [False]]).astype(np.int8)))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= LEAST_WORDS - 2:
            first = int(words.rows[row[start]])
            yield int(row[start]), start - first, end + 2 - first


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words of every text: (doc_id, runs, text).

    ``runs`` lists (start, length, period) by start, then period, words counted from
    0. ``text`` is the text with each run cut down to its first period, its words
    joined by single spaces. Words are parted by ASCII white space. Null and empty
    texts have no runs and give an empty text. Every input row gives one row,
    repeated rows and null ids included; other columns are ignored.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                stretches = defaultdict(list)
                for row, start, end in _stretches(texts):
                    stretches[row].append((start, end))
                runs, kept = [], []
                for row, text in enumerate(texts.cast(pa.large_binary())):
                    words, found = text.as_py().split(), []
                    for begin, end in stretches.get(row, ()):
                        ids: dict[bytes, int] = {}
                        part = np.array([ids.setdefault(word, len(ids)) for word in words[begin:end]])
                        found += [(begin + start, stop - start, period) for start, stop, period in find_runs(part)]
                    if found:
                        keep = np.ones(len(words), dtype=bool)
                        for start, length, period in found:
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    kept.append(b" ".join(words).decode())
                ids = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                yield pa.record_batch({"doc_id": ids, "runs": pa.array(runs, run_type), "text": pa.array(kept, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collapse, schema)


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per text: its number of runs, the run that repeats most often, and digests of all runs and of the shortened text.

    Takes the result of :func:`periodic_runs`. Of equally repetitive runs the first
    counts, then that with the shorter period; a text without runs has nulls there.
    """
    # Two different ratios of numbers below 2**26 differ as doubles too, so the order is exact.
    strongest = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("strongest", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"strongest.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
