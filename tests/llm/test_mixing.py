from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from pitwall.llm import mixing
from pitwall.llm.mixing import mixed_documents, mixed_sizes, permute, repeating_weights, shard_counts, target_words

SCHEMA = "doc_id long, text string, source string, size string, pass string, n_chars int"
WEIGHTS = repeating_weights(1, 2, 3)


def documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(int(rng.paretovariate(0.9)) * 7 % 3000)), f"s{int(rng.paretovariate(0.6)) % 5}",
             None, "x", 1) for i in range(400)]
    rows += [(1000, None, "s0", "", "", None), (1001, " \n", None, "", "", 2), (1002, "only one here", None, "", "", 2),
             (None, "no id " * 40, "s1", "", "", 2), (1, "again again " * 50, "s1", "", "", 3), rows[5], rows[5]]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_stop_at_three_times_the_size():
    assert target_words([10, 100, 1000], [1, 1, 1]) == [30, 300, 780]
    assert target_words([10, 10], [1, 3]) == [5, 15]
    assert target_words([0, 10], [1, 1]) == [0, 10]
    assert target_words([], []) == []


def test_permutations_and_shards_cover_everything_once():
    for n in (1, 2, 3, 5, 64, 1000):
        assert sorted(permute(np.arange(n), n, 9).tolist()) == list(range(n))
    slots = np.array([1000, 0, 77])
    found = [shard_counts(slots, shard, 7, 1) for shard in range(7)]
    assert sum(count for _, count in found).tolist() == slots.tolist()
    assert np.cumsum([0 * slots] + [count for _, count in found], axis=0)[:-1].tolist() == [f.tolist() for f, _ in found]


def test_each_source_comes_near_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_PART", 50)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 100)
    rows, docs = documents(spark)
    result = mixed_sizes(docs, WEIGHTS).collect()
    assert sorted(map(tuple, mixed_sizes(docs, WEIGHTS).collect()), key=str) == sorted(map(tuple, result), key=str)
    assert sorted((str(r.doc_id), r.size) for r in result) == sorted((str(r[0]), len((r[1] or "").split())) for r in rows)
    by_source = defaultdict(list)
    for r in result:
        assert 0 <= r.taken <= 3 * r.size
        by_source[r.source].append(r)
    for found in by_source.values():
        assert found[0].source_size == sum(r.size for r in found)
        assert abs(sum(r.taken for r in found) - found[0].target) <= 3 * mixing.BLOCK_WORDS


def plain_mix(rows: list[tuple]) -> list[tuple]:
    """Words taken of each document, by laying out every word and walking through all slots."""
    names = sorted({row[2] for row in rows}, key=lambda name: (name is None, name or ""))
    by_source = {name: sorted(((-1 if row[0] is None else row[0], len((row[1] or "").split())) for row in rows if row[2] == name))
                 for name in names}
    sizes = [sum(size for _, size in by_source[name]) for name in names]
    targets, found = target_words(sizes, WEIGHTS(len(names))), []
    for rank, (name, total, target) in enumerate(zip(names, sizes, targets)):
        owner = [k for k, (_, size) in enumerate(by_source[name]) for _ in range(size)]
        taken, blocks = [0] * len(by_source[name]), -(-total // mixing.BLOCK_WORDS)
        for slot in range(min(3 * blocks, round(target * blocks / total)) if total else 0):
            turn, at = divmod(slot, blocks)
            block = int(permute(np.array([at]), blocks, (7 * 3 + turn) * len(names) + rank)[0])
            for k in owner[block * mixing.BLOCK_WORDS:(block + 1) * mixing.BLOCK_WORDS]:
                taken[k] += 1
        found += [(doc_id, name, size, total, n) for (doc_id, size), n in zip(by_source[name], taken)]
    return sorted(found, key=str)


def test_words_taken_equal_a_walk_through_all_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 100)
    rows, docs = documents(spark)
    found = [(-1 if r.doc_id is None else r.doc_id, r.source, r.size, r.source_size, r.taken) for r in mixed_sizes(docs, WEIGHTS).collect()]
    assert sorted(found, key=str) == plain_mix(rows)


def test_mixed_texts_hold_the_words_taken(spark):
    rows, docs = documents(spark)
    sizes = mixed_sizes(docs, WEIGHTS).collect()
    texts = mixed_documents(docs, WEIGHTS)
    assert texts.columns == docs.columns
    found = texts.collect()
    assert sum(len(r.text.split()) for r in found) == sum(r.taken for r in sizes)
    assert all(r.n_chars == len(r.text) for r in found)
    whole = {(r[0], r[1]) for r in rows}
    assert any((r.doc_id, r.text) in whole for r in found)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixed_sizes(empty, WEIGHTS).count() == 0
    assert mixed_documents(empty, WEIGHTS).count() == 0
