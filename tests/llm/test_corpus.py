"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm import conversations, encoding, licenses, near_duplicates, packing, quality, resampling, toxicity, vector_search, warc

WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "ran len mis tor pul ke".split()]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, sentence string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(9, 30_000)
    texts = [None, "", "  \n\t ", "one", "Straße ÉTÉ don't \x1cx <|endoftext|> 1234 日本語 é a", long]
    texts += [prose(i, 120) for i in range(20)] + [prose(3, 120), prose(3, 120) + " tail"]
    rows = [(i, t, None if i % 5 == 0 else "en", None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[7]], DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def vocabulary():
    return encoding.vocabulary_path()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


def test_encoding_equals_the_tokenizer(docs, vocabulary, tokenizer):
    encoded = encoding.encode_documents(docs, vocabulary, docs_per_block=4).persist()
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in encoded.collect()) == want
    decoded = Counter((r.doc_id, r.text) for r in encoding.decode_ids(encoded, vocabulary).collect())
    assert decoded == Counter((i, tokenizer.decode(list(ids), skip_special_tokens=False)) for i, ids in want.elements())
    assert encoding.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_packing_covers_every_token_once(docs, vocabulary, tokenizer):
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    once = docs.dropDuplicates(["doc_id"])
    for r in packing.pack_documents(once, vocabulary, window=256).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts in [*sequences.values(), *pieces.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(x) for i, x in ids.items()}
    sizes = [sum(n for _, n in p) for p in sequences.values()]
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes)
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_quality_counts_equal_a_plain_count(docs):
    for r in quality.judge(docs).collect():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", r.text or "") if w]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept) and r.sentence == "clash"


def test_quality_rejects_long_texts_without_common_words(spark):
    common = quality.COMMON_WORDS["en"]
    sentence = lambda i, n: " ".join(w if k % 4 else common[(i + k // 4) % len(common)] for k, w in enumerate(prose(i, n).split()))
    rows = [(i, sentence(i, 60 + 10 * i), "en") for i in range(40)]
    rows += [(100 + i, prose(i, 60 + 40 * i) + " the of and to", "en") for i in (2, 9, 25)] + [(200, prose(1, 200), None), (201, "the list", "en")]
    verdicts = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, r in verdicts.items() if r.kept} == {*range(40), 200}
    assert not any(verdicts[i].base_failed for i in (102, 109, 125)) and verdicts[201].word_distance is None


def test_near_duplicates_share_a_class(spark, docs):
    base = prose(50, 300).split()
    edited = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(10, 290, 20)]
    more = spark.createDataFrame([(100 + i, t, None, None, None, None) for i, t in enumerate([" ".join(base).upper(), *edited, prose(51, 300)])], DOCS)
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs.union(more)).collect()}
    assert {found[100 + i] for i in range(len(edited) + 1)} == {100} and found[100 + len(edited) + 1] == 100 + len(edited) + 1
    assert found[26] == found[27] == found[9] == 9
    assert [found[i] for i in range(6)] == list(range(6))
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 26
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_a_unique_text_stays_when_its_id_is_shared_with_a_copy(spark):
    rows = [(1, prose(70, 80)), (2, prose(70, 80)), (2, prose(71, 80))]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {rows[0], rows[2]}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Copies with few edits are linked, also within a large family of texts that are only half alike."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    rng = random.Random(12)

    def edited(words: list[str], n: int) -> list[str]:
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = rng.choice(WORDS) + str(rng.randrange(50))
        return words

    base = [rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(200)]
    family = [edited(base, 14) for _ in range(60)]  # about 0.55 alike
    texts = [" ".join(t) for t in family + [edited(t, rng.randint(0, 4)) for t in family[:40]]]
    rarity = near_duplicates.shingle_rarity(spark.createDataFrame([(t,) for t in texts], "text string"))
    matrix = near_duplicates.similarities(pa.array(texts), rarity)
    one_by_one = near_duplicates.weighted_jaccard(pa.array(texts[:40]), pa.array(texts[60:]), rarity)
    assert np.allclose(matrix[range(40), range(60, 100)], one_by_one) and np.median(matrix) < 0.7
    labels = list(range(len(texts)))
    pairs = np.argwhere(matrix >= 0.8)
    for _ in texts:
        for a, b in pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    linked = [(a, b) for a, b in pairs if a < b]
    assert len(linked) > 20 and sum(found[a] == found[b] for a, b in linked) >= 0.9 * len(linked)
    assert all(labels[i] == labels[c] for i, c in found.items())


def test_resampling_keeps_good_text(spark):
    junk = lambda i: " ".join(w + "***" for w in prose(i, 100).split())
    rows = [(i, prose(i, 100) if i % 4 else junk(i)) for i in range(400)] + [(400, None), (401, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in resampling.resample(texts, labels).where("selected").collect()}
    assert {i for i in range(200, 400) if i % 4} <= kept and not {i for i in range(0, 400, 4)} & kept
    assert not {400, 401} & kept
    assert resampling.resample(texts, labels.limit(0)).where("selected").count() == len(rows) - 2
    assert resampling.resample(texts.limit(0), labels).count() == 0


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 100) for _ in range(3000)] + [5.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "value double")
    for k in (1, 700, 3050):
        assert resampling.kth_largest(table, k) == sorted(values, reverse=True)[k - 1]


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    insult = lambda i: prose(i, 30) + ". You grobian" + "".join(random.Random(i).choices("aeiou", k=2)) + " there. " + prose(i + 1000, 30)
    rows = [(i, insult(i) if i % 5 == 0 else prose(i, 65)) for i in range(600)] + [(600, None), (601, "?!")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = spark.sparkContext.broadcast(toxicity.fit(texts, labels))
    scores = {r.doc_id: r.score for r in texts.select("doc_id", toxicity.toxicity(model).alias("score")).collect()}
    right = sum((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 195 and scores[600] == scores[601] == 0
    found = toxicity.offending_sentences(texts.where("doc_id >= 400"), model).collect()
    assert sum("grobian" in r.sentence for r in found) >= 0.9 * len(found) > 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-9, 9, 6).tolist() for i in range(300)}
    vectors |= {300: [2**31] * 6, 301: vectors[0], 302: [1, 2], 350: []}
    table = spark.createDataFrame([*vectors.items(), (400, None)], "vec_id long, vector array<long>").repartition(4)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_inner_products(table.where("vec_id % 50 = 0"), table).collect()}
    want = {}
    for q in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[q])), i) for i, v in vectors.items() if i != q and len(v) == 6)  # 350 and 400 hold no vector
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert got == want


def test_conversations_keep_the_longest_log(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    logs = {1: turns[:1], 2: turns[:3], 3: turns, 4: turns, 5: turns[:2] + [("user", "else")], 6: turns[1:]}
    rows = [(c, k, role, text) for c, log in logs.items() for k, (role, text) in enumerate(log)]
    table = spark.createDataFrame(rows + rows[:4] + [(None, 0, "user", "x"), (7, None, None, None)], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.text for r in conversations.render_conversations(table).collect()}
    assert set(found) == {3, 5, 6, 7}
    assert found[3] == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|assistant|>\nbye\n"


def test_long_conversations_are_one_text(spark):
    log = [(1, k, "user", f"turn {k}") for k in range(2000)] + [(2, k, "user", f"turn {k}") for k in range(1500)]
    table = spark.createDataFrame(log, "conv_id long, turn long, role string, text string")
    found = conversations.render_conversations(table).collect()
    assert [(r.conv_id, r.n_turns, r.text) for r in found] == [(1, 2000, "".join(f"<|user|>\nturn {k}\n" for k in range(2000)))]
    assert conversations.render_conversations(table.limit(0)).count() == 0


def test_conversations_equal_a_plain_comparison(spark):
    """Random short logs, many of which begin others, against a comparison of every two of them."""
    rng = random.Random(5)
    logs = {c: tuple((rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randint(1, 6))) for c in range(120)}
    table = spark.createDataFrame([(c, k, *turn) for c, log in logs.items() for k, turn in enumerate(log)], "conv_id long, turn long, role string, text string")
    want = {c for c, log in logs.items() if not any(o[: len(log)] == log and (len(o) > len(log) or d < c) for d, o in logs.items())}
    found = {r.conv_id: r.text for r in conversations.render_conversations(table).collect()}
    assert found == {c: "".join(f"<|{role}|>\n{text}\n" for role, text in logs[c]) for c in want}


def test_long_labelled_texts_train_the_toxicity_model(spark):
    long = lambda i: prose(i, 4000) + (". You grobian there. " if i % 2 else ". ") + prose(i + 500, 50)
    texts = spark.createDataFrame([(i, long(i)) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = spark.sparkContext.broadcast(toxicity.fit(texts, labels))
    insult = spark.createDataFrame([("You grobian there.",), (prose(900, 6) + ".",)], "text string")
    toxic, clean = (r.score for r in insult.select(toxicity.toxicity(model).alias("score")).collect())
    assert toxic > 0.5 > clean
    assert not toxicity.fit(texts.limit(0), labels)[:-1].any()


def test_archives_round_trip(spark, scratch_dir):
    same = "ä" * 600
    html = {1: same, 2: same, 3: same, 4: "short", 5: "short", 6: None, 7: "x\r\n\r\ny" * 400, -3: ""}
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, f"{scratch_dir}/one", file_bytes=600)
    assert manifest.count() > 1
    for r in warc.read_archives(manifest, f"{scratch_dir}/one").collect():
        payload = (html[r.page_id] or "").encode()
        revisit = r.page_id in (1, 2)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.html == (None if revisit else payload.decode())
    warc.write_archives(pages.repartition(5), f"{scratch_dir}/two", file_bytes=600)
    content = lambda d: {n: open(f"{d}/{n}", "rb").read() for n in os.listdir(d) if n.endswith(".gz")}
    assert content(f"{scratch_dir}/one") == content(f"{scratch_dir}/two")


def test_license_lines_are_found(spark):
    rows = [(1, "some text\n\nlicensed under the APACHE license version 2.0"), (2, "Released under the MIT License."), (3, "the license"), (4, None), (5, "")]
    found = {(r.doc_id, r.line, r.license) for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 2, "Apache-2.0"), (2, 0, "MIT")}


def test_license_texts_headers_and_notices_are_found_within_texts(spark):
    before, after = prose(60, 80) + "\n", "\n" + prose(61, 80)
    wrap = lambda text, width: "\n".join("# " + line for line in textwrap.wrap(text, width))
    texts = {name: known[-1] for name, known in licenses.TEMPLATES.items() if len(known[-1]) > 900}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= set(texts)
    cases = [(before + wrap(text, 60) + after, {(1, name)}) for name, text in texts.items()]
    cases += [(before + wrap(text, 50) + after, {(1, name)}) for name, text in licenses.HEADERS.items()]
    cases += [
        ('Licensed under the Apache License, Version 2.0 (the "License");', {(0, "Apache-2.0")}),
        ("This work is licensed under the GNU General Public License, version 2.", {(0, "GPL-2.0")}),
        ("This work is licensed under the GNU General Public License, version 4.", set()),
        (before + prose(62, 9) + " released under\nthe MIT License. " + after, {(1, "MIT")}),
        ("Released under the MIT License.\n" * 3 + "Licensed under CC BY-NC 4.0.", {(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "CC-BY-NC-4.0")}),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = defaultdict(set)
    for r in licenses.license_notices(table).collect():
        found[r.doc_id].add((r.line, r.license))
    assert [found[i] for i in range(len(cases))] == [want for _, want in cases]


def test_pipeline_stages_return_documents(spark, sf_small):
    kept = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, n = kept.columns, kept.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf_small)
        assert kept.columns == columns and 0 < kept.count() <= n, name
        n = kept.count()
    assert corpus_pipeline.run(spark, sf_small).select("doc_id").distinct().count() == n


def test_pipeline_stages_leave_columns_alone(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    names = ["n_words", "_text", "selected", "weighed", "kept", "priority", "a.b"]
    marked = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        marked = stage(spark, marked, sf_small)
        assert marked.columns == docs.columns + names
        wrong = " or ".join(f"`{name}` <> concat('{name}', doc_id)" for name in names)
        assert marked.where(wrong).count() == 0 < marked.count()
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), sf_small).count() == 0
