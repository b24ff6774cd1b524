from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash

from pitwall.llm.components import connected_components
from pitwall.llm.simhash import keep_one_of_each, link_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, bits string, component string"


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    bits = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s, 42) >> bit & 1)
    return sum(1 << bit for bit, count in bits.items() if 2 * count > len(shingles))


def components(points, linked):
    """The smallest member of each point's component, by plain search."""
    name = {}
    for start in sorted(points):
        todo = [start] if start not in name else []
        while todo:
            point = todo.pop()
            if point not in name:
                name[point] = start
                todo += [other for other in points if other not in name and linked(point, other)]
    return name


def test_matches_plain_search(spark):
    rng = random.Random(6)
    base = [rng.choice(["the", "Of", "ünd", "and", "is", "to", "a", "in"]) + str(rng.randrange(30)) for _ in range(200)]
    texts = []
    for _ in range(60):
        words = list(base) if rng.random() < 0.6 else rng.sample(base, rng.randrange(1, 150))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "new"
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [None, "", " \t", "one", "one two", "ONE", "x y " * 3000]
    rows = [(100 - i, text, "x", None) for i, text in enumerate(texts)]
    prints = {i: plain_fingerprint(text) for i, text, _, _ in rows}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    docs = spark.createDataFrame(rows + rows[:2], SCHEMA)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) + 2
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{prints[i]:016x}", expected[i]) for i in prints}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_links_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    points = {0, 2**64 - 1}
    for _ in range(40):
        point = int(rng.integers(0, 2**63)) * 2
        for _ in range(12):
            points.add(point)
            point ^= sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 4), replace=False))
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    distinct = spark.createDataFrame([(signed(p),) for p in points], "bits long")
    for max_cell in (3, 1000):
        groups = connected_components(link_fingerprints(distinct, 2, max_cell)).collect()
        found = {r.node: r.component for r in groups}
        expected = components({signed(p) for p in points}, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
        assert {p: found.get(p, p) for p in expected} == expected


def test_long_chains_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 500), (7, 8), (600, None), (701, 700)]
    found = {(r.node, r.component) for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(301)} | {(700, 700), (701, 700)}


def test_no_documents_and_no_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "some text", "", "")], SCHEMA)
    assert near_duplicates(docs).first().component_id is None
    assert keep_one_of_each(docs).count() == 1
