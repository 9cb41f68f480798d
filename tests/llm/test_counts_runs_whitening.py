"""Token counts, runs of repeated words and whitening against the library, brute force and plain numpy.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ratewise.llm import periodic_runs, token_counts, whitening
from ratewise.llm.encoding import vocabulary_path

DOCS = "doc_id long, text string, runs string, n_tokens string"


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), found by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(seed: int) -> str:
    rng = random.Random(seed)
    words: list[str] = []
    while len(words) < 40 + seed % 200:
        part = [rng.choice("abcde"[: 1 + seed % 5]) + "é" for _ in range(rng.randint(1, 8))]
        words += part * rng.choice([1, 1, 4, 6])
    return rng.choice([" ", "\n", "\t \x0b"]).join(words * rng.choice([1, 1, 5]))


@pytest.fixture(scope="module")
def docs(spark):
    odd = [None, "", " ", "  a", "a  ", "▁x▁▁", "<s> </s> <unk> <0x41>", "é日本　x y\x00", "tab\tline\n\n end.", "word " * 5000, "x" * 30_000, "ab" * 200 + " ab" * 90]
    texts = odd + [repetitive(seed) for seed in range(60)]
    rows = [(i if i % 9 else None, text, "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:], DOCS).repartition(3).persist()


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    vocabulary = vocabulary_path(token_counts.PIECE_FILE)
    library = SentencePieceProcessor(model_file=vocabulary)
    want = Counter()
    for row in docs.collect():
        text = row.text or ""
        n = len(library.encode(text))
        want[row.doc_id, len(text.encode()), n, n > 4096] += 1
    assert Counter(map(tuple, token_counts.count_tokens(docs, vocabulary).collect())) == want
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_token_counts_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 5)
    vocabulary = vocabulary_path(token_counts.PIECE_FILE)
    counter = token_counts.TokenCounter(vocabulary, token_counts.single_token_words(vocabulary))
    texts = [repetitive(seed) + f" zq{seed} qqz" for seed in range(20)]
    assert [counter.count([text])[0] for text in texts] == list(map(len, counter.processor.encode(texts)))


def test_runs_equal_brute_force(docs):
    want, got = Counter(), Counter()
    for row in docs.collect():
        words = [word.decode() for word in (row.text or "").encode().split()]
        runs = brute_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[row.doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    for row in periodic_runs.periodic_runs(docs).collect():
        got[row.doc_id, tuple(map(tuple, row.runs)), row.text] += 1
    assert got == want
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run_is_the_one_that_repeats_most(spark):
    runs = [[(0, 8, 2), (20, 12, 3), (40, 13, 3), (60, 26, 6)], []]
    found = spark.createDataFrame([(1, runs[0], "a"), (2, runs[1], "")], "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
    first, second = periodic_runs.summarise_runs(found).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (4, 40, 13, 3, 4333)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == second.collapsed_sha256


def test_re_pair_keeps_the_sequence():
    for seed in range(30):
        words = repetitive(seed).split()
        ids = {word: i for i, word in enumerate(dict.fromkeys(words))}
        sequence, rules = periodic_runs.re_pair([ids[word] for word in words], len(ids))
        expand = lambda symbol: expand(rules[symbol][0]) + expand(rules[symbol][1]) if symbol in rules else [symbol]
        assert [i for symbol in sequence for i in expand(symbol)] == [ids[word] for word in words]


def vectors_frame(spark, vectors: list):
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, n string")


def test_whitening_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((400, 60)) * np.linspace(90, 10, 60)).astype(int) + 1_000_000
    vectors = x.tolist() + [None, [], [1, 2]] + x[:1].tolist()  # left out but for the repeated row
    x = np.vstack([x, x[:1]])
    found = whitening.whiten(vectors_frame(spark, vectors), components=8).toPandas()
    assert len(found) == 401 * 8 and set(found["n"]) == {401}
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    ids = np.append(np.arange(400), 403)
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    want = centred @ axes / np.sqrt(values)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.square(centred).mean(0).sum())
    exact = np.square(401 * x - x.sum(0)).sum(1)
    deviations = found.groupby("vec_id")["deviation"].first()
    assert [int(deviations[i]) for i in ids] == exact.tolist()
    assert found["identity_error"].max() < 1e-9


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitening.whiten(vectors_frame(spark, [[1, 2]]).limit(0)).count() == 0
    assert whitening.whiten(vectors_frame(spark, [[1, 2], [1, 2], None])).count() == 0
    line = whitening.whiten(vectors_frame(spark, [[0, 0, 5], [2, 2, 5], [4, 4, 5]])).collect()
    assert {row.component for row in line} == {1} and np.isclose(max(row.whitened for row in line), 1.5**0.5)


def test_whitening_of_vectors_with_few_dimensions_of_variance(spark):
    rng = np.random.default_rng(6)
    flat = rng.integers(-9, 9, (80, 3)) @ rng.integers(-9, 9, (3, 90))
    found = whitening.whiten(vectors_frame(spark, flat.tolist()), components=10).toPandas()
    assert found["component"].max() == 3 and found["identity_error"].max() < 1e-6
