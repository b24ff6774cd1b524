from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from pitwall.llm.packing import TokenEncoder, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, tier string"


def test_encoder_matches_the_tokenizer():
    tokenizer = Tokenizer.from_file(PATH)
    rng = random.Random(1)
    parts = ["the", " ", "  ", "\n", "Über", "'s", "12", "’", "!?", " ", "中文", "\U0001f600", "౜", "\t", "\x1c",
             "<|endoftext|>", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TokenEncoder(PATH).encode(texts) == expected
    ids = np.frombuffer(TokenEncoder(PATH).encode(["a <|endoftext|> b"])[0], "<u4").tolist()
    assert ids == [64, 220, tokenizer.token_to_id("<|endoftext|>"), 275]


def check(rows, texts, tiers=(2048, 1024, 512, 256)):
    tokenizer = Tokenizer.from_file(PATH)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(documents) == set(texts)
    for doc_id, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert b"".join(p.ids for p in pieces) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
    steps = defaultdict(set)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        size = sum(p.length for p in pieces)
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert size <= tiers[0] and size & (size - 1) == 0
        steps[pieces[0].step_group].add(pieces[0].tier)
    assert all(len(found) == 1 for found in steps.values())


def test_every_token_lies_in_one_full_window(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdehiorst") for _ in range(rng.randrange(1, 9)))
    texts = {i: " ".join(word() for _ in range(int(rng.paretovariate(0.7)) % 9000)) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "\n\n", None: "no id"}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA).repartition(3, "doc_id")
    check(pack_documents(docs, PATH, buffer_tokens=20_000).collect(), texts)


def test_small_inputs(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH).count() == 0
    check(pack_documents(spark.createDataFrame([(1, None, "", "")], SCHEMA), PATH).collect(), {1: None})
