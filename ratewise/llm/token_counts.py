"""Token counts of whole texts, merging pieces only for words that are not one token.

The vocabulary's pieces never hold a space behind another character, so no merge
crosses the start of a word with its leading spaces: a text's count is the sum over
such words. Before a corpus is read, every piece is encoded on its own; those that
come out as a single token count as one wherever they stand as a whole word. Only
other words go through the merges, each once for as long as a task remembers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.encoding import vocabulary_path
from ratewise.llm.text import slices
from ratewise.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

SPACE = "▁"  # how the vocabulary spells a space
#: A task remembers the counts of this many words, none above this length.
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 64

_SPACED_WORD = re.compile(" ( *[^ ]*)")


def _processor(vocabulary: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=vocabulary)


def single_token_words(vocabulary: str) -> frozenset[str]:
    """Words, without the space before them, that the vocabulary encodes as one token.

    Fails for a vocabulary whose texts cannot be counted word by word.
    """
    processor = _processor(vocabulary)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    sample = " Aé  ﬁ\t\n "
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or processor.normalize(sample) != SPACE + sample.replace(" ", SPACE):
        raise ValueError("this vocabulary joins words or rewrites texts")
    words = [piece[1:] for piece in pieces if piece.startswith(SPACE)]
    words = [word for word in words if word and SPACE not in word]
    return frozenset(word for word, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1)


def spaced_words(text: str) -> list[str]:
    """The text's words, cut before each space that starts one; further spaces before a word stay with it."""
    text = text.replace(SPACE, " ")
    if text and ("  " in text or text[0] == " " or text[-1] == " "):
        return _SPACED_WORD.findall(" " + text)
    return text.split(" ") if text else []


class TokenCounter:
    """Counts the tokens of texts and remembers words within bounds."""

    def __init__(self, vocabulary: str, single: frozenset[str]):
        self.processor = _processor(vocabulary)
        self.single = single
        #: The empty word is a last space with no word behind it.
        self.known = {"": len(self.processor.encode("a ")) - len(self.processor.encode("a"))}

    def sizes(self, words: set[str]) -> dict[str, int]:
        """Tokens of each word, the new ones encoded in one call."""
        sizes = {word: self.known[word] for word in words if word in self.known}
        new = list(words - sizes.keys())
        merged = dict(zip(new, map(len, self.processor.encode(new, num_threads=1))))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {"": self.known[""]}
        self.known.update((word, n) for word, n in merged.items() if len(word) <= REMEMBERED_LENGTH)
        return sizes | merged

    def count(self, texts: list[str]) -> list[int]:
        totals, rests = [], []
        for text in texts:
            words = spaced_words(text)
            rest = [word for word in words if word not in self.single]
            totals.append(len(words) - len(rest))
            rests.append(rest)
        sizes = self.sizes(set().union(*rests))
        return [total + sum([sizes[word] for word in rest]) for total, rest in zip(totals, rests)]


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text column, as the vocabulary's own library gives them.

    No begin, end or other special token is added, and their strings within a
    text are ordinary text. Null and empty texts have 0 tokens.
    """
    spark = SparkSession.active()
    single = spark.sparkContext.broadcast(single_token_words(vocabulary))  # at most the vocabulary's size

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary, single.value)
        for texts in batches:
            yield pa.array([n for part in slices(texts) for n in counter.count(part.to_pylist())], pa.int64())

    return counts(text.cast("string"))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every document: (doc_id, n_bytes, n_tokens, over_limit).

    Every input row gives one row, repeated rows and null ids included; other
    columns are ignored. ``n_bytes`` counts the text in UTF-8.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a training window."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path(PIECE_FILE))
