from __future__ import annotations

import hashlib
import os
import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import repeats
from pitwall.llm.jobs import repeated_passages
from pitwall.llm.repeats import names, remove_repeats

SCHEMA = "doc_id long, text string, live string, n_words int"


def plain_removal(texts):
    """Kept words by id, with a set of all windows seen before."""
    seen, out = set(), {}
    for doc_id in sorted(texts, key=lambda i: (i is None, i)):
        words = (texts[doc_id] or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        out[doc_id] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


def made_up(n):
    """Invented texts of few words, with shared passages, copies and loops."""
    rng = random.Random(12)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(20))
    passages = [[word() for _ in range(rng.randrange(15, 70))] for _ in range(8)]
    texts = {}
    for i in range(n):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages)[rng.randrange(5):] if rng.random() < 0.5 else [word() for _ in range(rng.randrange(60))]
        texts[i * 3] = rng.choice([" ", "\n", "  "]).join(words)
    return texts | {1: texts[30], 4: None, 7: "", 10: "x y " * 400, 13: "loop " * 19, 16: "loop " * 21, None: texts[33]}


def test_matches_plain_search(spark, monkeypatch):
    texts = made_up(300)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(5)
    expected = plain_removal(texts)
    for runs in (50_000, 3):
        monkeypatch.setattr(repeats, "HEAVY_RUNS", runs)
        found = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect()}
        assert found == expected


def test_a_line_in_every_document_fills_no_group(spark, monkeypatch):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    line, passage = words(12), words(33)
    texts = {i: " ".join([*words(25), *line, *words(25)]) for i in range(400)}
    texts |= {1000 + i: " ".join([*words(30), *passage[i % 5:], *line, *words(i % 3), *line]) for i in range(200)} | {2000: texts[7], None: texts[8]}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()] + [(9, texts[9], "x", 1)], SCHEMA).repartition(7)
    keyed = docs.selectExpr("doc_id", "xxhash64(doc_id, text) as row_key", "cast(text as binary) as text")
    largest = lambda: repeats.filed_suffixes(keyed).groupBy("key").agg(F.sum(F.octet_length("words") / 8).alias("n")).agg(F.max("n")).first()[0]
    assert largest() > 5_000
    monkeypatch.setattr(repeats, "HEAVY_RUNS", 50)
    assert largest() < 50 * 60
    found = remove_repeats(docs).collect()
    assert len(found) == len(texts) + 1 and {r.doc_id: tuple(r)[1:] for r in found} == plain_removal(texts)


def test_repeated_rows_stay(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(5, text, "", 1), (5, text, "", 1), (6, text, "", 1)], SCHEMA)
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(5, 0), (5, 0), (6, 50)]


def test_words_with_equal_checksums_differ(spark):
    assert crc32(b"plumless") == crc32(b"buckeroo")
    around = " ".join(map(str, range(19)))
    docs = spark.createDataFrame([(i, f"{around} {word} {around}", "", 1) for i, word in enumerate(["plumless", "buckeroo"])], SCHEMA)
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (1, 0)]


def test_landed_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    expected = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in plain_removal(texts).items()}
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages(spark, root).collect()} == expected


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_names_tell_sequences_apart():
    codes = np.random.default_rng(1).integers(0, 3, 3000).astype(np.uint64)
    for length in (1, 2, 3, 8, 13, 20):
        found = names(codes, length)
        expected = [tuple(codes[i:i + length]) for i in range(len(codes) - length + 1)]
        assert len(found) == len(expected) and len(set(found.tolist())) == len(set(expected)) == len(set(zip(found.tolist(), expected)))
