from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.jobs import toxicity_scores
from pitwall.llm.toxicity import (DIMENSIONS, FILTERS, LETTERS, WIDTHS, Scorer, best_threshold, hashed_parts, score_toxicity,
                                  train)

SCHEMA = "doc_id long, text string, lang string, score string, toxic int"


def made_up(n):
    """Invented texts; every fourth holds one of a few words that mark it."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 7)))
    rows, toxic = [], {}
    for i in range(n):
        words = [word() for _ in range(rng.choice([5, 80, 300]))]
        toxic[i] = int(i % 4 == 0)
        if toxic[i]:
            words[rng.randrange(len(words))] = rng.choice(["Zork!", "zorkling", "zorkest", "vrum"])
        rows.append((i, " ".join(words), rng.choice(["en", "de", None]), None, 1))
    return rows, toxic


def test_held_out_documents_are_told_apart(spark):
    rows, toxic = made_up(1200)
    rows += [(2000, None, None, "", 1), (2001, "", "xx", "", 0), (2002, "a b " * 50_000 + "zork", "en", "", 0), rows[1],
             (None, "no id", "en", "", 0)]
    labels = spark.createDataFrame([*toxic.items(), (1, None), (3, 0)], "doc_id long, toxic int")
    held_out = F.col("doc_id") % 5 == 2
    found = score_toxicity(spark.createDataFrame(rows, SCHEMA), labels, held_out).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    wrong = sum(r.predicted != toxic[r.doc_id] for r in found if r.held_out and r.doc_id in toxic)
    assert wrong <= 5
    by_id = {r.doc_id: r for r in found}
    assert by_id[2000].score == by_id[2001].score < 0.3 and by_id[2002].predicted == 1


def test_held_out_labels_change_nothing(spark):
    rows, toxic = made_up(300)
    docs, held_out = spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 2
    both = [{r.doc_id: r.score for r in score_toxicity(docs, spark.createDataFrame(
        [(i, t if i % 5 != 2 else other) for i, t in toxic.items()], "doc_id long, toxic int"), held_out).collect()}
        for other in (0, 1)]
    assert both[0] == both[1]


def plain_score(model, text: bytes) -> float:
    """One text alone: every filter at every word and once past the end, its strongest response, the logistic layer."""
    known = {int(h): row for h, row in zip(model.hashes, model.embeddings[1:].astype(float))}
    words = [sum((known.get(int(h), np.zeros(DIMENSIONS)) for h in parts), np.zeros(DIMENSIONS))
             for parts in hashed_parts(text.translate(LETTERS).split())]
    words += [np.zeros(DIMENSIONS)] * 3
    logit, output = float(model.output[-1]), iter(model.output[:-1])
    for width, filters, biases in zip(WIDTHS, model.filters, model.biases):
        for k in range(FILTERS):
            weights = [filters[:, offset * FILTERS + k] for offset in range(width)]
            strongest = max(biases[k] + sum(words[at + offset] @ weights[offset] for offset in range(width))
                            for at in range(len(words) - 2))
            logit += max(0.0, strongest) * next(output)
    return 1 / (1 + np.exp(-logit))


def test_scores_equal_a_plain_convolution_over_each_text_alone():
    rows, toxic = made_up(200)
    texts = [row[1].encode() for row in rows]
    model = train([hashed_parts(text.translate(LETTERS).split()) for text in texts], np.array([toxic[i] for i in range(200)], np.float32),
                  steps=60)
    texts = [b"", b"zork", b"a", *texts[:40], b"", None, b"vrum zork", b"zorkling"]
    found = Scorer(model).scores(texts)
    assert np.allclose(found, [plain_score(model, text or b"") for text in texts], atol=1e-4)
    assert np.allclose(found, [Scorer(model).scores([text])[0] for text in texts], atol=1e-5)


def test_accuracy_on_the_landed_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    rows = toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic, found = np.array(rows).T
    assert (found[toxic == 1] == 1).mean() > 0.9 and (found[toxic == 0] == 0).mean() > 0.99


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "x", "en", "", 0)], SCHEMA)
    assert [(r.score < 0.01, r.predicted) for r in score_toxicity(docs, none, F.lit(False)).collect()] == [(True, 0)]
    assert score_toxicity(docs.limit(0), none, F.lit(False)).count() == 0


def test_threshold_makes_fewest_errors():
    assert best_threshold(np.array([100, 600]), np.array([0, 9]), np.array([50, 1]), 0.3) == 0.3
    assert 0.1 < best_threshold(np.array([100, 200]), np.array([0, 9]), np.array([50, 0]), 0.3) <= 0.2
    assert best_threshold(np.array([100]), np.array([0]), np.array([50]), 0.3) == 0.3
