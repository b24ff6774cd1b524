"""Toxicity scores from a small convolutional text classifier.

Words are hashed, whole and by their beginnings and endings, and the embeddings
of the hashes are added up. Filters of several widths slide over the whole
text, the strongest response of each is kept, and a logistic layer turns these
into a score. Hashes never seen in training add nothing, however long a text
is. Training runs in numpy on a bounded sample;
scoring runs in the tasks that hold the texts. Flags use a threshold for each
language, calibrated on labelled documents that the classifier was not fitted
on.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import as_bytes, stored

DIMENSIONS = 12
FILTERS = 16
WIDTHS = (1, 2, 3)
PADDING = max(WIDTHS)
MIN_DOCUMENTS = 4
MAX_KNOWN = 300_000
SCORE_BINS = 1_000
# Lower case, with punctuation as blanks.
LETTERS = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                          (string.ascii_lowercase + " " * len(string.punctuation)).encode())


def hashed_parts(words: Iterable[bytes]) -> np.ndarray:
    """Hashes of each word, its first four and six bytes, and its last four."""
    return np.array([(crc32(w), crc32(w[:4], 1), crc32(w[:6], 2), crc32(w[-4:], 3)) for w in words],
                    np.int64).reshape(-1, 4)


def padded(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All documents end to end with blank rows behind each, and where each starts."""
    blank = np.zeros((PADDING, *documents[0].shape[1:]), documents[0].dtype)
    rows = np.concatenate([part for document in documents for part in (document, blank)])
    return rows, np.cumsum([0] + [len(document) + PADDING for document in documents[:-1]])


def last_windows(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Behind the last position of each document from which no filter reaches into the next one."""
    return np.append(starts[1:], n_rows) - (PADDING - 1)


@dataclass
class Classifier:
    hashes: np.ndarray  # known hashes in order
    embeddings: np.ndarray  # a row of zeros for unknown hashes, then one for each known hash
    filters: list[np.ndarray]  # for each width: dimension x (offset, filter)
    biases: list[np.ndarray]
    output: np.ndarray  # for each filter, then the intercept

    @classmethod
    def new(cls, hashes: np.ndarray, seed: int) -> Classifier:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, (len(hashes) + 1, DIMENSIONS)).astype(np.float32)
        embeddings[0] = 0
        return cls(hashes, embeddings,
                   [rng.normal(0, 0.5, (DIMENSIONS, width * FILTERS)).astype(np.float32) for width in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   np.append(rng.uniform(0.2, 0.6, FILTERS * len(WIDTHS)), -2).astype(np.float32))

    def rows(self, parts: np.ndarray) -> np.ndarray:
        """The embedding row of each hash; 0 for unknown ones."""
        if not len(self.hashes):
            return np.zeros_like(parts)
        place = np.minimum(np.searchsorted(self.hashes, parts), len(self.hashes) - 1)
        return np.where(self.hashes[place] == parts, place + 1, 0)

    def responses(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every position."""
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            parts = vectors @ filters
            found = parts[:, :FILTERS] + bias
            for offset in range(1, width):
                found[:-offset] += parts[offset:, offset * FILTERS:(offset + 1) * FILTERS]
            yield found

    def scores(self, vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        bounds = np.column_stack([starts, last_windows(starts, len(vectors))]).ravel()
        strongest = np.hstack([np.maximum.reduceat(found, bounds)[::2] for found in self.responses(vectors)])
        logits = np.maximum(strongest, 0) @ self.output[:-1] + self.output[-1]
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -40, 40)))


def train(documents: list[np.ndarray], toxic: np.ndarray, seed: int = 5, steps: int = 300, batch: int = 32,
          rate: float = 0.1) -> Classifier:
    """Fit a classifier to documents given as hashes (word x part), by AdaGrad.

    A quarter of each batch is toxic. Only hashes found in several documents are
    learned. Only the positions that
    win the pooling get gradients, so a step touches few embeddings.
    """
    hashes, count = np.unique(np.concatenate([np.unique(document) for document in documents]), return_counts=True)
    model, rng = Classifier.new(hashes[count >= MIN_DOCUMENTS], seed), np.random.default_rng(seed)
    documents = [model.rows(document) for document in documents]
    squares = {id(a): np.full(a.shape, 1e-3, np.float32) for a in
               (model.embeddings, model.output, *model.filters, *model.biases)}

    def step(array: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        past = squares[id(array)]
        past[rows] += gradient ** 2
        array[rows] -= rate * gradient / np.sqrt(past[rows])

    kinds = [np.flatnonzero(toxic == kind) for kind in (0, 1)]
    for _ in range(steps):
        chosen = np.concatenate([rng.choice(kind, n) for kind, n in zip(kinds, (batch - batch // 4, batch // 4))])
        vectors, starts = padded([model.embeddings[documents[k]].sum(1) for k in chosen])
        parts, _ = padded([documents[k] for k in chosen])
        ends = last_windows(starts, len(vectors))
        found = list(model.responses(vectors))
        best = [np.array([r[s:e].argmax(0) + s for s, e in zip(starts, ends)]) for r in found]
        strongest = np.hstack([np.take_along_axis(r, b, 0) for r, b in zip(found, best)])
        pooled = np.maximum(strongest, 0)
        logits = pooled @ model.output[:-1] + model.output[-1]
        error = ((1 / (1 + np.exp(-np.clip(logits, -40, 40))) - toxic[chosen]) / len(chosen)).astype(np.float32)
        back = error[:, None] * model.output[:-1] * (strongest > 0)
        rows, changes = [], []
        for k, width in enumerate(WIDTHS):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            by_offset = model.filters[k].reshape(DIMENSIONS, width, FILTERS)
            gradient = np.zeros_like(by_offset)
            for offset in range(width):
                where = best[k] + offset
                gradient[:, offset] = np.einsum("nfd,nf->df", vectors[where], part)
                change = np.einsum("df,nf->nfd", by_offset[:, offset], part)
                inside = part != 0
                rows.append(parts[where[inside]].ravel())
                changes.append(np.repeat(change[inside], parts.shape[1], 0))
            step(model.filters[k], gradient.reshape(DIMENSIONS, -1))
            step(model.biases[k], part.sum(0))
        step(model.output, np.append(pooled.T @ error, error.sum()))
        unique, place = np.unique(np.concatenate(rows), return_inverse=True)
        total = np.zeros((len(unique), DIMENSIONS), np.float32)
        np.add.at(total, place, np.concatenate(changes))
        step(model.embeddings, total, unique)
        model.embeddings[0] = 0
    return model


class Scorer:
    """Scores whole texts, keeping the vectors of words met before."""

    def __init__(self, model: Classifier):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known = {b"": 0}  # the blank word pads the end of a text
        self.vectors = np.zeros((1, DIMENSIONS), np.float32)

    def vectors_of(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > MAX_KNOWN:
            self.forget()
        if new := list(set(words).difference(self.known)):
            at = len(self.known)
            self.known.update(zip(new, range(at, at + len(new))))
            if at + len(new) > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros((len(self.vectors) + len(new), DIMENSIONS), np.float32)])
            self.vectors[at:at + len(new)] = self.model.embeddings[self.model.rows(hashed_parts(new))].sum(1)
        return self.vectors[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        found, words, starts = [np.zeros(0)], [], []
        for text in texts:
            starts.append(len(words))
            words += text.translate(LETTERS).split() if text else []
            words += [b""] * PADDING
            if len(words) > 30_000:
                found.append(self.model.scores(self.vectors_of(words), np.array(starts)))
                words, starts = [], []
        if starts:
            found.append(self.model.scores(self.vectors_of(words), np.array(starts)))
        return np.concatenate(found)


def score_texts(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, lang, score`` for every row; the score depends on the text alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"),
                                              pa.array(scorer.scores(texts), pa.float64())], ["doc_id", "lang", "score"])

    return docs.select("doc_id", "lang", as_bytes()).mapInArrow(run, "doc_id long, lang string, score double")


def best_threshold(bins: np.ndarray, toxic: np.ndarray, clean: np.ndarray, default: float) -> float:
    """The score that makes the fewest errors; ``default`` without both kinds, or if as good."""
    if not toxic.sum() or not clean.sum():
        return default
    by_bin = np.zeros((2, SCORE_BINS + 1))
    np.add.at(by_bin[0], bins, toxic)
    np.add.at(by_bin[1], bins, clean)
    missed = np.concatenate([[0], by_bin[0].cumsum()[:-1]])
    errors = missed + by_bin[1][::-1].cumsum()[::-1]
    return default if errors[round(default * SCORE_BINS)] == errors.min() else float(errors.argmin()) / SCORE_BINS


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3,
                   fit_documents: int = 8_000, fit_chars: int = 20_000) -> DataFrame:
    """A toxicity score for every row of ``docs``, with flags.

    Takes ``doc_id, text, lang`` and ``doc_id, toxic`` of ``labels``; other
    columns are ignored. Labels of documents for which ``held_out`` (a condition
    on ``doc_id``) holds are never used. The classifier is fitted on at most
    ``fit_documents`` labelled documents of up to ``fit_chars`` characters, half
    of each kind at most; every text is scored whole. ``predicted`` is 1 from
    ``threshold`` on, ``flagged`` from the language's own ``lang_threshold`` on.
    Null and empty texts get the score of a text without known words, and so
    does everything (score 0) if there are no labels of both kinds. Repeated
    rows each get a row with the same score. Rows without ``doc_id`` are scored
    too; no label belongs to them.
    """
    usable = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .where(~held_out).withColumn("deal", F.xxhash64("doc_id", F.lit("fit"))))
    short = docs.where(F.char_length("text") <= fit_chars).select("doc_id", as_bytes())
    sample = None
    for kind in ("toxic = 1", "toxic = 0"):
        # Chosen by id first, so that only the chosen texts travel.
        part = usable.where(kind).where("deal % 5 != 0").orderBy("deal", "doc_id").limit(fit_documents // 2)
        sample = part if sample is None else sample.unionAll(part)
    rows = short.join(sample, "doc_id").orderBy("deal").select("text", "toxic").toPandas()
    toxic = rows["toxic"].to_numpy(np.float32)
    if 0 < toxic.sum() < len(toxic):
        documents = [hashed_parts(bytes(text).translate(LETTERS).split()) for text in rows["text"]]
        model = train(documents, toxic)
    else:
        model = Classifier.new(np.zeros(0, np.int64), 0)
        model.output[:] = [0] * (len(model.output) - 1) + [-40]
    scored = stored(score_texts(docs, model))

    counts = (scored.join(usable.where("deal % 5 = 0"), "doc_id")
              .groupBy("lang", F.floor(F.col("score") * SCORE_BINS).cast("int").alias("bin"))
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))

    def calibrate(group: pd.DataFrame) -> pd.DataFrame:
        best = best_threshold(group["bin"].to_numpy(), group["toxic"].to_numpy(), group["clean"].to_numpy(), threshold)
        return pd.DataFrame({"of_lang": group["lang"][:1], "own": [best]})

    by_lang = counts.groupBy("lang").applyInPandas(calibrate, "of_lang string, own double")
    return (scored.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .withColumn("lang_threshold", F.coalesce("own", F.lit(threshold)))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                    "lang_threshold", (F.col("score") >= F.col("lang_threshold")).alias("flagged")))
