"""Phrases against plain counting of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pitwall.llm import phrases


def plain_phrases(docs: list[tuple], top: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in found.items():
        n, scored = sum(count for phrase, count in f.items() if len(phrase) == 1), []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            if any(len(longer) == 3 and len(phrase) == 2 and phrase in (longer[:2], longer[1:]) and 100 * count >= 50 * a
                   for longer, count in f.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        rows += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                 for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def made_up_texts() -> list[tuple]:
    draw = random.Random(3)
    words = ["the", "The", "of", "a", "New", "york", "city", "hall", "é", "𝄞x", "x\x00y", " ", "rare1"] + [f"w{k}" for k in range(40)]
    weights = [1 / (k + 1) for k in range(len(words))]
    ends = [" "] * 12 + ["\t ", ", ", ". ", "\n", "!", "\x0b", " - "]
    texts = ["".join(word + draw.choice(ends) for word in draw.choices(words, weights, k=draw.randint(1, 90))) for _ in range(600)]
    return [(text, draw.choice(["en", "en", "de", None, "und"])) for text in texts] + [
        (None, "en"), ("", None), ("... !", "fr"), ("new york city hall. " * 400, "en")]


def mined(spark, docs: list[tuple], top: int, monkeypatch) -> tuple[list[tuple], list[int]]:
    """The phrases found, and how many pairs each count of longer phrases began with."""
    began, count = [], phrases.count_longer
    monkeypatch.setattr(phrases, "count_longer", lambda texts, words, pairs=None: (
        pairs is not None and began.append(pairs.count())) or count(texts, words, pairs))
    table = spark.createDataFrame([(*doc, 1) for doc in docs], "text string, lang string, count int").repartition(3)
    return sorted(map(tuple, phrases.mine_phrases(table, top=top).collect())), began


@pytest.mark.parametrize("top", [5, 40])
def test_equals_plain_counting(spark, monkeypatch, top):
    docs = made_up_texts()
    assert mined(spark, docs, top, monkeypatch)[0] == plain_phrases(docs, top)


def test_pairs_of_words_that_mostly_occur_apart_begin_no_longer_phrase(spark, monkeypatch):
    docs = [("new york city. " * 20 + "san juan bay. " * 20 + "on the way. " * 10 + "on. the. way. " * 200, "en")]
    found, began = mined(spark, docs, 2, monkeypatch)
    assert found == plain_phrases(docs, 2)
    assert began == [4]  # of six pairs


def test_all_longer_phrases_count_where_the_best_pairs_belong_to_some(spark, monkeypatch):
    """Both best pairs are parts of phrases with a low score, so a phrase of loosely bound words comes first."""
    docs = [("x y z. " * 10 + "u v w. " * 10 + "z. w. " * 990 + "k l m. " * 40 + "k. l. m. " * 60, "en")]
    found, began = mined(spark, docs, 1, monkeypatch)
    assert found == plain_phrases(docs, 1) and found[0][2] == "k l m"
    assert len(began) == 2 and began[0] < began[1] == 6


@pytest.mark.parametrize("length", [2, 3])
def test_tiles_and_full_vocabularies_lose_nothing(monkeypatch, length):
    """One task with few ranks, small tiles and buffers, and a vocabulary that overflows."""
    for name, value in {"BUFFER": 500, "READ_WORDS": 200, "MAX_WORDS": 30, "TILE_BITS": 2, "CELLS": 16, "RANKS": 16}.items():
        monkeypatch.setattr(phrases, name, value)
    docs = [(text, lang or "und") for text, lang in made_up_texts()]
    batches = [pa.record_batch({"lang": [lang for _, lang in part], "text": [(text or "").encode() for text, _ in part]})
               for part in (docs[:300], docs[300:])]
    top = [("en", word) for word in (b"the", b"of", b"new", b"york", b"city")] + [("de", b"the"), ("de", b"of")]
    everything = b"\xff" * (phrases.MARKS // 8)
    pairs = phrases.FrequentPairs([("en", [b"new", b"york"]), ("de", [b"the", b"rare1"]), ("de", [b"of", b"the"])], everything)
    found, expected = Counter(), Counter()
    for batch in phrases.count_in_task(iter(batches), top, everything, pairs if length == 3 else None):
        for lang, phrase, count in zip(*(column.to_pylist() for column in batch.columns)):
            found[lang, phrase] += count
    for text, lang in docs:
        words = phrases.split_pieces((text or "").encode())
        for at in range(len(words) - length + 1):
            if b"." not in words[at:at + length]:
                expected[lang, b" ".join(words[at:at + length])] += 1
    assert found == expected


def test_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
