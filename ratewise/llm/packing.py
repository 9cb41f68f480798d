"""Packing documents into training windows of a fixed length.

Documents arrive one by one. A window that is partly filled belongs to a level,
its number of tokens, and a level array counts the windows of each level. A
document goes to the level that leaves the smallest sum of squared counts
(Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares
algorithm for bin packing", 2006), which keeps levels evenly used, so that a
window of the right size is at hand for most documents. Longer documents are cut.
Every Spark partition packs its own documents. What is partly filled at its end
is joined and cut into full windows and, last, windows of a power of two.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.encoding import vocabulary_path, word_encoder
from ratewise.sources.tables import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
MAX_OPEN = 2048

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class LevelPacker:
    """Windows under way, by level. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self.counts = np.zeros(window + 1, dtype=np.int64)  # of windows at each level; 0 and full stay 0
        self.open: dict[int, list[list]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list]:
        """Take a document in; yield the windows that it fills."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start : start + self.window], len(ids))]
        if whole < len(ids):
            yield from self._place((doc_id, whole, ids[whole:], len(ids)))
        if self.counts.sum() > self.max_open:
            yield from self.close(last=False)

    def _place(self, piece: tuple) -> Iterator[list]:
        size = len(piece[2])
        before = self.counts[: self.window + 1 - size]
        # Leaving level f and entering f + size changes the sum by 2 (after - before + 1).
        change = 2 * (self.counts[size:] - before + 1)
        change[-1] -= 2 * self.counts[self.window] + 1  # a full window leaves the levels
        change[0] = 2 * self.counts[size] + 1 if size < self.window else 0
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self.counts[level + size] += 1
            self.open[level + size].append(pieces)

    def close(self, last: bool = True) -> Iterator[list]:
        """Cut what is partly filled into full windows; keep the rest open unless it is the last."""
        rest = [piece for level in sorted(self.open, reverse=True) for pieces in self.open[level] for piece in pieces]
        self.open.clear()
        self.counts[:] = 0
        tokens = sum(len(piece[2]) for piece in rest)
        while tokens >= self.window or last and tokens:
            size = self.window if tokens >= self.window else 1 << (tokens.bit_length() - 1)
            tokens -= size
            filled = []
            while size:
                doc_id, start, ids, doc_tokens = rest.pop()
                filled.append((doc_id, start, ids[:size], doc_tokens))
                if len(ids) > size:
                    rest.append((doc_id, start + size, ids[size:], doc_tokens))
                size -= len(filled[-1][2])
            yield filled
        if tokens:
            self.counts[tokens] = 1
            self.open[tokens] = [rest]


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode ``docs`` and pack them into sequences of at most ``window`` tokens.

    Each document's ids end with ``end_id``, so null and empty texts have one
    token. Returns one row per piece: doc_id, start (ids of its document before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and offset in the sequence. Repeated
    rows are packed as often as they occur; other columns are ignored. A window
    must be a power of two.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")

    def pack(batches):
        encoder, packer = word_encoder(vocabulary), LevelPacker(window)
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], dtype="<u4").tobytes()

        def rows(sequences):
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, doc_tokens in pieces:
                    out.append((doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, sequence, offset))
                    offset += len(ids)
                sequence += 1
            return out

        names = [field.split()[0] for field in PIECES.split(", ")]
        table = lambda out: pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=names)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                ids = np.frombuffer(encoder.encode(text or b"") + end, dtype="<u4")
                out += rows(packer.add(doc_id, ids))
            if out:
                yield table(out)
        if out := rows(packer.close()):
            yield table(out)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
