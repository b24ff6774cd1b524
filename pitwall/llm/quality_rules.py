"""Quality filter whose cutoffs are risk-controlled on labelled documents.

A logistic score of a few text statistics ranks documents from good to junk.
Half of the labelled documents fit the score; the other half, the holdout,
choose one cutoff per stratum. A cutoff is valid when the exact binomial test
shows, at the corrected level, that it rejects at most a set share of good
documents. Cutoffs are tested from the most cautious on until the first
failure, which needs no correction within a stratum; the level is divided by
the number of strata (Bonferroni), so all guarantees hold together.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.tables import split_words, stored

SYMBOLS = b"#*$%&|<>"
SHOUTING = b"!?"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
BLANKS_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SCORE_BINS = 1_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SIGNALS = ("symbol_share", "shouting_share", "upper_share", "same_word_share", "repeat_share", "dup_line_share",
           "distinct_share", "word_length")


def repeated_words(ids: np.ndarray, n_distinct: int) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    if len(ids) < 4:
        return 0
    pairs = ids[:-1] * n_distinct + ids[1:]
    if n_distinct > 2_000_000:  # else three ids fit in 63 bits
        pairs, n_pairs = np.unique(pairs, return_inverse=True)[1], len(pairs)
    windows = pairs[:-1] * n_distinct + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def text_statistics(text: bytes | None) -> tuple:
    """The counts and signals of one whole text; all zero for a missing or blank one."""
    words = split_words(text)
    if not words:
        return (0,) * len(COUNTS) + (0.0,) * len(SIGNALS)
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(word, len(index)) for word in words), np.int64, len(words))
    n, chars = len(words), len(text.translate(None, BLANKS_AND_CONTINUATIONS))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_dup_lines, n_repeated = len(lines) - len(set(lines)), repeated_words(ids, len(index))
    count = lambda letters: len(text) - len(text.translate(None, letters))
    signals = (min(n_symbols / n, 4.0), min(count(SHOUTING) / n, 4.0), count(UPPER) / chars,
               float((ids[1:] == ids[:-1]).mean()) if n > 1 else 0.0, n_repeated / n, n_dup_lines / len(lines),
               len(index) / n, min(chars / n, 20.0) / 20.0)
    return (n, chars, n_symbols, n_dup_lines, n_repeated) + signals


STATISTICS = pa.struct([(name, pa.int64()) for name in COUNTS] + [("signals", pa.list_(pa.float64()))])


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]
                          + [T.StructField("signals", T.ArrayType(T.DoubleType()))]))
def statistics(texts: pa.Array) -> pa.Array:
    """The counts and ``signals`` of each text."""
    rows = [text_statistics(text.as_py()) for text in texts]
    return pa.array([dict(zip(COUNTS, row)) | {"signals": row[len(COUNTS):]} for row in rows], STATISTICS)


def fit_junk_score(signals: np.ndarray, junk: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Ridge-penalised logistic weights (intercept last) by Newton's method."""
    x = np.column_stack([signals, np.ones(len(signals))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - junk) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), gradient)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1, dtype=float)
    steps = np.log(n - i + 1) - np.log(i) + math.log(p) - math.log1p(-p)
    logs = n * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def choose_cutoff(bins: np.ndarray, good: np.ndarray, max_false_rejection: float, level: float) -> int:
    """The lowest score bin from which on documents may be rejected; ``SCORE_BINS`` rejects none.

    ``good[i]`` good holdout documents score in ``bins[i]``. Bins below one half
    hold documents that are likelier good than junk, so the cutoff stays above.
    """
    counts = np.zeros(SCORE_BINS, np.int64)
    np.add.at(counts, bins, good)
    total, rejected, cutoff = int(counts.sum()), 0, SCORE_BINS
    for candidate in range(SCORE_BINS - 1, SCORE_BINS // 2 - 1, -1):
        rejected += int(counts[candidate])
        if rejected > max_false_rejection * total or (
                (counts[candidate] or candidate == SCORE_BINS - 1)
                and binomial_tail(rejected, total, max_false_rejection) > level):
            break
        cutoff = candidate
    return cutoff


def junk_bin(signals: Column, weights: list[float]) -> Column:
    """The score of a document, as one of ``SCORE_BINS`` bins; higher is likelier junk."""
    total = F.lit(weights[-1])
    for k, weight in enumerate(weights[:-1]):
        total = total + F.lit(weight) * signals[k]
    return F.least(F.floor(F.lit(SCORE_BINS) / (1 + F.exp(-total))), F.lit(SCORE_BINS - 1)).cast("int")


class QualityRules(NamedTuple):
    """Weights of the junk score and the cutoff of each stratum (``of_stratum, cutoff``); None if nothing
    can be learned."""
    weights: list[float] | None
    cutoffs: DataFrame | None

    def judge(self, measured: DataFrame) -> DataFrame:
        """``measured`` (``stratum, stats``) with ``base_failed`` and ``kept``; adds no shuffle."""
        failed = base_failed(F.col("stats"))
        rejected = F.lit(False)
        if self.cutoffs is not None:
            measured = measured.join(F.broadcast(self.cutoffs), F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
            rejected = F.coalesce(junk_bin(F.col("stats.signals"), self.weights) >= F.col("cutoff"), F.lit(False))
        return measured.withColumns({"base_failed": failed, "kept": ~failed & ~rejected})


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def learn_rules(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01, risk: float = 0.05,
                fit_rows: int = 20_000) -> QualityRules:
    """Rules from measured documents (``doc_id, stratum, stats``) and their labels (``doc_id, quality``: 1 good, 0 junk).

    With probability of at least ``1 - risk``, no stratum loses more than
    ``max_false_rejection`` of its good documents to the cutoffs. A stratum with
    too few labelled documents for that proof has no cutoff. The score is fitted
    on at most ``fit_rows`` labelled documents (those with the lowest hash of
    their id); cutoffs use the whole holdout. Null labels are ignored. Strata
    are few by design (languages), so their cutoffs fit everywhere.
    """
    labelled = (measured.where(~base_failed(F.col("stats")))
                .join(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")),
                      "doc_id")
                .withColumn("deal", F.xxhash64("doc_id")))
    fit = (labelled.where("deal % 2 = 0").orderBy("deal", "doc_id").limit(fit_rows)
           .select("stats.signals", "quality").toPandas())
    junk = (fit["quality"] == 0).to_numpy(float)
    if not 0 < junk.sum() < len(junk):
        return QualityRules(None, None)
    weights = fit_junk_score(np.array(fit["signals"].tolist()), junk).tolist()
    good = stored(labelled.where("deal % 2 != 0 and quality = 1")
                  .withColumn("bin", junk_bin(F.col("stats.signals"), weights))
                  .groupBy("stratum", "bin").agg(F.count("*").alias("good")))
    n_strata = max(1, good.select("stratum").distinct().count())

    def cutoff_of(rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = choose_cutoff(rows["bin"].to_numpy(), rows["good"].to_numpy(), max_false_rejection, risk / n_strata)
        return pd.DataFrame({"of_stratum": rows["stratum"][:1], "cutoff": [cutoff]})

    return QualityRules(weights, good.groupBy("stratum").applyInPandas(cutoff_of, "of_stratum string, cutoff int"))


def measure(docs: DataFrame, stratum: str) -> DataFrame:
    return stored(docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"),
                              statistics(F.col("text").cast("binary")).alias("stats")))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Which documents to keep: one row per row of ``docs`` with its counts and verdict.

    Takes ``doc_id, text`` and the ``stratum`` column of ``docs``; other columns
    are ignored. ``base_failed`` marks texts under 50 words or with over half of
    their words in repeated three-word windows; a null or blank text has no
    words. ``learn_rules`` says what else is rejected. Null strata form one
    stratum; repeated rows get equal verdicts.
    """
    measured = measure(docs, stratum)
    judged = learn_rules(measured, labels).judge(measured)
    return judged.select("doc_id", *[f"stats.{name}" for name in COUNTS], "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps. Texts are measured where they lie, not shuffled."""
    rules = learn_rules(measure(docs, stratum), labels)
    # Declared as not deterministic, so that Spark measures a text once and not again for each condition.
    once = statistics.asNondeterministic()
    measured = docs.select(F.struct("*").alias("doc"), F.col(stratum).cast("string").alias("stratum"),
                           once(F.col("text").cast("binary")).alias("stats"))
    return rules.judge(measured).where("kept").select("doc.*")
