"""Subword encoding and decoding of whole corpora, one encoding per distinct word.

White space always ends a word of the vocabularies used here, so a text's ids
are the ids of its white-space separated words in order. Encoding a word is far
dearer than finding it, and a corpus repeats its words: documents are cut into
blocks, each block's distinct words are shuffled by a hash of the word, every
distinct word is encoded once, and the ids go back to the blocks, where they are
joined by position. Words and ids travel as compressed lists, one for each block
and hash part, which take far less room than a row for each word. Decoding joins ids to the vocabulary's pieces, a table whose size the
vocabulary file fixes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import read_table

DOCS_PER_BLOCK = 4096
WORD_FILE = "word_bpe_49k.json"


def vocabulary_path(name: str = WORD_FILE) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids of white-space separated words, as little-endian unsigned 32-bit integers.

    Each word is encoded once and remembered; the memory is emptied when it
    holds ``most`` words. Most words are Latin letters with some punctuation
    behind, which the vocabulary's rules part into two lower-case pieces: these
    go straight to the merge table, other words through the whole tokenizer.
    """

    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    PLAIN = re.compile(f"([{LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)")

    def __init__(self, vocabulary: str, most: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.most = most
        letters = [chr(c) for c in range(0xDF, 0x100) if chr(c).isalpha()]
        self.spelling = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
        # The short way holds for vocabularies whose rules part a sample as it does.
        sample = "Größe, déjà***"
        self.short = self._whole(sample) == self._part("größe") + self._part(",") + self._part("déjà") + self._part("***")

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            tokens = self.model.tokenize(part if part.isascii() else part.translate(self.spelling))
            ids = self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def learn(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Encode the words that are new; return the ids of all known words."""
        words = set(words)
        if len(self.known) + len(words) > self.most:
            self.known.clear()
            self.parts = {"": b""}
        for word in [w for w in words if w not in self.known]:
            text = word.decode()
            plain = self.short and self.PLAIN.fullmatch(text)
            self.known[word] = self._part(plain[1].lower()) + self._part(plain[2]) if plain else self._whole(text)
        return self.known

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        ids = self.known
        try:
            return b"".join([ids[w] for w in words])
        except KeyError:
            ids = self.learn(words)
            return b"".join([ids[w] for w in words])


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python worker: what one task has learnt serves the next."""
    return WordEncoder(vocabulary)


def _block(docs_per_block: int):
    return F.coalesce(F.floor(F.col("doc_id") / docs_per_block), F.lit(0)).cast("long").alias("block")


def _by_block(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    blocks = batch.column("block")
    for block in pc.unique(blocks).to_pylist():
        yield block, batch.filter(pc.equal(blocks, block))


def _texts(column: pa.Array) -> Iterator[bytes]:
    """Texts one by one, so that no second copy of a whole batch is held."""
    return (text.as_py() or b"" for text in column.cast(pa.binary()))


def _distinct_words(parts: int):
    """Distinct words of each block and batch, in one list for each of ``parts`` hash parts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in _by_block(batch):
                found: set[bytes] = set()
                for text in _texts(rows.column("text")):
                    found.update(text.split())
                words = sorted(found)  # neighbours share beginnings and compress well
                part = np.fromiter(map(crc32, words), np.uint32, len(words)) % parts
                order = np.argsort(part, kind="stable")
                lists = [at for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(at)]
                yield pa.record_batch(
                    {
                        "block": pa.array([block] * len(lists), pa.int64()),
                        "part": pa.array([int(part[at[0]]) for at in lists], pa.int64()),
                        "words": pa.array([zstandard.compress(b" ".join([words[i] for i in at])) for at in lists], pa.binary()),
                    }
                )

    return find


def _ids_by_word(lists: pa.Table) -> dict[bytes, bytes]:
    """The ids of every word in some encoded lists."""
    known: dict[bytes, bytes] = {}
    for words, sizes, ids in zip(*(lists.column(c).to_pylist() for c in ("words", "sizes", "ids"))):
        data, ends = zstandard.decompress(ids), np.cumsum(np.frombuffer(zstandard.decompress(sizes), "<u4"), dtype=np.int64).tolist()
        known.update(zip(zstandard.decompress(words).split(b" "), [data[i:j] for i, j in zip([0, *ends], ends)]))
    return known


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One compressed row per block and batch: texts shuffle at a third of their size."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        for block, part in _by_block(batch):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                writer.write_batch(part)
            packed = pa.array([sink.getvalue().to_pybytes()], pa.binary())
            yield pa.record_batch({"block": pa.array([block], pa.int64()), "docs": packed})


def encode_documents(docs: DataFrame, vocabulary: str, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Ids of every text: (doc_id, ids), ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Every input row gives one row, repeated
    rows and null ids included; other columns are ignored. A block holds the
    documents of ``docs_per_block`` consecutive ids.
    """
    rows = docs.select(_block(docs_per_block), F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def encode_words(batches):
        encoder = WordEncoder(vocabulary)  # of this task alone: no other task has its words
        for batch in batches:
            sizes, ids = [], []
            for packed in batch.column("words").to_pylist():
                words = zstandard.decompress(packed).split(b" ")
                known = encoder.learn(words)
                found = [known[w] for w in words]
                sizes.append(zstandard.compress(np.fromiter(map(len, found), "<u4", len(found)).tobytes()))
                ids.append(zstandard.compress(b"".join(found)))
            columns = {"block": batch.column("block"), "words": batch.column("words")}
            yield pa.record_batch({**columns, "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})

    def place(words: pa.Table, packed: pa.Table) -> pa.Table:
        ids = _ids_by_word(words)
        doc_ids, encoded = [], []
        for row in packed.column("docs").to_pylist():
            part = pa.ipc.open_stream(row).read_all().combine_chunks()
            doc_ids += part.column("doc_id").to_pylist()
            for text in part.column("text").chunks:
                encoded += [b"".join([ids[w] for w in t.split()]) for t in _texts(text)]
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(encoded, pa.binary())})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = (
        rows.select("block", "text")
        .mapInArrow(_distinct_words(parts), "block long, part long, words binary")
        .repartition("part")
        .mapInArrow(encode_words, "block long, words binary, sizes binary, ids binary")
    )
    packed = rows.mapInArrow(_pack, "block long, docs binary")
    return words.groupBy("block").cogroup(packed.groupBy("block")).applyInArrow(place, "doc_id long, ids binary")


def pieces(vocabulary: str) -> list[bytes]:
    """The vocabulary's pieces by id, as many as the file holds."""
    tokenizer = word_encoder(vocabulary).tokenizer
    if tokenizer.decoder is not None:
        raise ValueError("this vocabulary needs its own decoder")
    table = {i: piece.encode() for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def decode_ids(encoded: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """Texts of encoded documents, their pieces parted by single spaces: (doc_id, text).

    With ``digests`` it returns the number of ids and the SHA-256 of the ids and
    of the text instead: (doc_id, n_tokens, ids_sha256, decoded_sha256).
    """
    table = encoded.sparkSession.sparkContext.broadcast(pieces(vocabulary))  # as many as the vocabulary file holds

    def decode(batches):
        piece = table.value.__getitem__
        for batch in batches:
            ids = [i or b"" for i in batch.column("ids").to_pylist()]
            texts = (b" ".join(map(piece, np.frombuffer(i, dtype="<u4").tolist())) for i in ids)
            if not digests:
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array([t.decode() for t in texts], pa.string())})
                continue
            sha = lambda values: pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": counts, "ids_sha256": sha(ids), "decoded_sha256": sha(texts)})

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "doc_id long, text string"
    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded, with digests of both."""
    path = vocabulary_path()
    return decode_ids(encode_documents(read_table(spark, data_dir, "documents"), path), path, digests=True)
