"""Phrases that occur together far more often than their parts would suggest, by language.

Words are numbered by how frequent they are in the corpus. A pair of frequent
words then has a fixed address in a square of counters, which is cut into
tiles. A tile that many pairs fall into is counted in place, without looking
anything up; pairs of thinly filled tiles and of rarer words are sorted and
counted as coordinates. Frequent pairs are ranked anew like words and paired
with the word that follows them, which counts phrases of three words. A phrase
can only be frequent if its parts are, so all others are left out early: rarer
words before pairs are counted, rarer pairs before longer phrases are. Pairs
whose words mostly occur apart cannot be part of a listed longer phrase either.

Each task adds up what it sees before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.disclosure import MARKS, is_marked, marks
from pitwall.llm.tables import stored

MIN_COUNT = 10
DROP_SHARE = 50  # percent of a phrase's occurrences within one longer phrase
SCORE_SCALE = 1_000_000

# Capitals become small, sentence signs and line ends become a full stop between blanks.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
STOP, RARE = b".", -1

RANKS = 4096  # words, and pairs, with an address of their own
TILE_BITS = 9
CELLS = 1 << 2 * TILE_BITS
ID_BITS = 21  # three numbers fit into one of 63 bits
ID_MASK = (1 << ID_BITS) - 1
MAX_WORDS = 1 << 18  # words that a task remembers
READ_WORDS = 300_000  # words worked on at once
BUFFER = 2_000_000  # pairs added up at once
PARTS = 64
RESERVE = 2  # pairs ranked for each phrase wanted, as some belong to longer phrases


def split_pieces(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop between pieces."""
    return text.translate(LETTERS).replace(b"\n", b" . ").split()


class Vocabulary:
    """Numbers for the words of all languages: the most frequent ones have fixed numbers, others those
    of their first occurrence. Words not in ``frequent`` (marked by checksum) have none."""

    def __init__(self, top: list[tuple[str, bytes]] = (), frequent: bytes | None = None):
        self.top, self.frequent = top, frequent
        self.reset()

    def reset(self) -> None:
        self.languages: dict[str, Language] = {}
        self.words: list[bytes] = []
        self.langs: list[str] = []
        self.checks: list[int] = []
        self.known = 0
        for lang, word in self.top:
            self.number(lang, word)

    def number(self, lang: str, word: bytes) -> int:
        return self.language(lang)[word]

    def language(self, lang: str) -> Language:
        if lang not in self.languages:
            self.languages[lang] = Language(self, lang)
        return self.languages[lang]

    def full(self) -> bool:
        return self.known > MAX_WORDS


class Language(dict):
    """Numbers for the words of one language."""

    def __init__(self, vocabulary: Vocabulary, lang: str):
        super().__init__({STOP: RARE})
        self.vocabulary, self.lang = vocabulary, lang

    def __missing__(self, word: bytes) -> int:
        all_ = self.vocabulary
        all_.known += 1
        check = crc32(self.lang.encode() + b" " + word)
        if all_.frequent is not None and not is_marked(check, all_.frequent):
            self[word] = RARE
            return RARE
        all_.words.append(word)
        all_.langs.append(self.lang)
        all_.checks.append(check)
        self[word] = len(all_.words) - 1
        return self[word]


def marked(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = numbers % MARKS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def read_numbers(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The numbers of the words of many texts in a row, with a gap wherever no phrase can reach across."""
    for batch in batches:
        parts, size = [np.full(1, RARE)], 0
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = split_pieces(text.as_py() or b"")
            parts += [np.fromiter(map(vocabulary.language(lang).__getitem__, words), np.int64, len(words)), parts[0]]
            size += len(words)
            if size > READ_WORDS or vocabulary.full():
                yield np.concatenate(parts)
                parts, size = parts[:1], 0
        yield np.concatenate(parts)


class Tiles:
    """Counts of pairs: a left part with the word behind it. ``left_codes`` gives the numbers behind a left
    rank; the first ``n_words`` words have a rank."""

    def __init__(self, left_codes: np.ndarray, n_words: int):
        self.left_codes, self.n_words = left_codes, n_words
        self.dense: dict[int, np.ndarray] = {}
        self.ranked, self.others, self.size = [], [], 0

    def add(self, left_rank: np.ndarray, right: np.ndarray, codes: np.ndarray) -> None:
        """Pairs by rank (too large: none) and by the numbers of all their words."""
        hot = (left_rank < len(self.left_codes)) & (right < self.n_words)
        left_rank, right = left_rank[hot], right[hot]
        tile = (left_rank >> TILE_BITS) * (RANKS >> TILE_BITS) + (right >> TILE_BITS)
        low = (1 << TILE_BITS) - 1
        self.ranked.append(tile << 2 * TILE_BITS | (left_rank & low) << TILE_BITS | right & low)
        self.others.append(codes[~hot])
        self.size += len(codes)

    def sparse(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes and counts of the pairs since the last call, except those that went to dense tiles."""
        if not self.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ranked = np.concatenate(self.ranked)
        tile = (ranked >> 2 * TILE_BITS).astype(np.uint8)
        order = np.argsort(tile, kind="stable")
        ends = np.cumsum(np.bincount(tile, minlength=(RANKS >> TILE_BITS) ** 2))
        for number, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            cells = ranked[order[start:end]]
            if end - start >= CELLS // 8 or number in self.dense and end > start:
                counts = np.bincount(cells & CELLS - 1, minlength=CELLS)
                self.dense[number] = self.dense.get(number, 0) + counts
            else:
                self.others.append(self.codes(cells))
        found = np.unique(np.concatenate(self.others), return_counts=True)
        self.ranked, self.others, self.size = [], [], 0
        return found

    def codes(self, cells: np.ndarray) -> np.ndarray:
        tile, low, side = cells >> 2 * TILE_BITS, (1 << TILE_BITS) - 1, RANKS >> TILE_BITS
        left = (tile // side << TILE_BITS) | (cells >> TILE_BITS & low)
        return self.left_codes[left] << ID_BITS | (tile % side << TILE_BITS) | cells & low

    def counted(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Codes and counts of the dense tiles."""
        for number, counts in self.dense.items():
            cells = np.flatnonzero(counts)
            yield self.codes(cells | number << 2 * TILE_BITS), counts[cells]


PHRASES = "lang string, phrase binary, count long"


def written(codes: np.ndarray, counts: np.ndarray, length: int, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Counted phrases as text."""
    words, langs = pa.array(vocabulary.words, pa.binary()), pa.array(vocabulary.langs, pa.string())
    for start in range(0, len(codes), 500_000):
        part = codes[start:start + 500_000]
        numbers = [pa.array(part >> ID_BITS * k & ID_MASK) for k in reversed(range(length))]
        phrase = pc.binary_join_element_wise(*[words.take(n) for n in numbers], b" ") if length > 1 else words.take(numbers[0])
        yield pa.RecordBatch.from_arrays([langs.take(numbers[0]), phrase, pa.array(counts[start:start + 500_000], pa.int64())],
                                         names=["lang", "phrase", "count"])


def summed(texts: DataFrame, count) -> DataFrame:
    """Add up the phrase counts that ``count`` makes of each task's texts."""
    return (texts.mapInArrow(count, PHRASES).groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
            .agg(F.sum("count").alias("count")))


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word; a null word counts all of its language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = Vocabulary(), np.zeros(0, np.int64)

        def flush() -> Iterator[pa.RecordBatch]:
            yield from written(np.arange(len(counts)), counts, 1, vocabulary)
            langs, place = np.unique(np.array(vocabulary.langs, object), return_inverse=True)
            totals = np.bincount(place, counts, len(langs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.nulls(len(langs), pa.binary()), pa.array(totals)],
                                             names=["lang", "phrase", "count"])

        for numbers in read_numbers(batches, vocabulary):
            new = np.bincount(numbers + 1, minlength=len(vocabulary.words) + 1)[1:]
            new[:len(counts)] += counts
            counts = new
            if vocabulary.full():
                yield from flush()
                vocabulary.reset()
                counts = np.zeros(0, np.int64)
        if len(counts):
            yield from flush()

    return summed(texts, count)


def check(lang: Column, word: Column) -> Column:
    return F.crc32(F.concat(lang, F.lit(" "), word))


def pair_check(first, second):
    """A number for two words from their checksums; the same on columns and arrays."""
    return first * 31 + second


def most_frequent(phrases: DataFrame) -> list[tuple[str, str]]:
    """The ``RANKS`` most frequent phrases of all languages."""
    rows = phrases.orderBy(F.desc("count"), "lang", "phrase").limit(RANKS).collect()
    return [(row["lang"], row["phrase"]) for row in rows]


class FrequentPairs(NamedTuple):
    """Pairs that longer phrases may begin with: the most frequent ones, and marks for all."""
    top: list[tuple[str, list[bytes]]]
    marks: bytes


def count_in_task(batches: Iterator[pa.RecordBatch], top: list[tuple[str, bytes]], frequent: bytes,
                  pairs: FrequentPairs | None) -> Iterator[pa.RecordBatch]:
    """Counts of pairs of words, or with ``pairs`` of phrases of three words."""
    vocabulary, length, left_codes = Vocabulary(top, frequent), 2, np.arange(len(top))
    if pairs:
        ranked, length, bits = set(top), 3, np.frombuffer(pairs.marks, np.uint8)
        left_codes = np.array([vocabulary.number(lang, first) << ID_BITS | vocabulary.number(lang, second)
                               for lang, (first, second) in pairs.top if {(lang, first), (lang, second)} <= ranked], np.int64)
        by_code = np.argsort(left_codes)
    tiles = Tiles(left_codes, len(top))
    for numbers in read_numbers(batches, vocabulary):
        left, right = numbers[:-1], numbers[1:]
        whole = (left >= 0) & (right >= 0)
        if not pairs:
            left, right = left[whole], right[whole]
            tiles.add(left, right, left << ID_BITS | right)
        else:
            checks, at = np.array(vocabulary.checks, np.int64), np.flatnonzero(whole)
            whole[at] = marked(pair_check(checks[left[at]], checks[right[at]]), bits)
            at = np.flatnonzero(whole[:-1] & whole[1:])
            pair, last, rank = left[at] << ID_BITS | right[at], right[at + 1], np.full(len(at), RANKS)
            if len(left_codes):
                place = by_code[np.minimum(np.searchsorted(left_codes, pair, sorter=by_code), len(by_code) - 1)]
                rank = np.where(left_codes[place] == pair, place, RANKS)
            tiles.add(rank, last, pair << ID_BITS | last)
        if tiles.size > BUFFER or vocabulary.full():
            yield from written(*tiles.sparse(), length, vocabulary)
        if vocabulary.full():
            vocabulary.reset()
    yield from written(*tiles.sparse(), length, vocabulary)
    for codes, counts in tiles.counted():
        yield from written(codes, counts, length, vocabulary)


def count_longer(texts: DataFrame, words: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Occurrences of pairs of frequent ``words``, or of phrases of three words made of frequent ``pairs``."""
    top = [(lang, word.encode()) for lang, word in most_frequent(words)]
    frequent, frequent_pairs = marks(words.select(check(F.col("lang"), F.col("phrase")))), None
    if pairs is not None:
        first, second = (check(F.col("lang"), F.substring_index("phrase", " ", side)) for side in (1, -1))
        frequent_pairs = FrequentPairs([(lang, pair.encode().split(b" ")) for lang, pair in most_frequent(pairs)],
                                       marks(pairs.select(pair_check(first, second))))
    return summed(texts, partial(count_in_task, top=top, frequent=frequent, pairs=frequent_pairs))


def cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score``: each phrase with the cut into two parts that scores lowest."""
    cuts = (phrases.withColumn("words", F.size(F.split("phrase", " ", -1)))
            .withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .select("lang", "phrase", F.col("count").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("head"),
                    F.expr("substring_index(phrase, ' ', k - words)").alias("tail")))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).withColumns(
        {"above": exact("a") * exact("a") * F.lit(SCORE_SCALE), "below": exact("l") * exact("r")})
    least = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    return (cuts.groupBy("lang", "phrase", "a").agg(least.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def best_phrases(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language with their rank: by score, then by count, then by bytes."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each part first, so that a large language is not sorted in one task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    return (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))


def close_pairs(scored_pairs: DataFrame, floors: DataFrame) -> DataFrame:
    """Pairs within phrases of three words that matter where only scores from ``floors`` (lang, floor) on count.

    Such a phrase a b c scores that much itself, or it makes up ``DROP_SHARE`` of a pair that does. It occurs at most
    as often as a b and b c. So each of these pairs makes up at least that share of the floor of one of its words.
    """
    enough = F.col("a") * (100 * SCORE_SCALE) >= F.col("floor") * DROP_SHARE * F.least("l", "r")
    return (scored_pairs.join(floors, "lang", "left").where(F.coalesce(enough, F.lit(True)))
            .select("lang", "phrase", F.col("a").alias("count")))


def rank_phrases(texts: DataFrame, words: DataFrame, pairs: DataFrame, scored_pairs: DataFrame, floors: DataFrame, top: int,
                 min_count: int) -> DataFrame:
    """The best phrases of two and three words; those that score less than the floor of their language may be wrong."""
    triples = stored(count_longer(texts, words, close_pairs(scored_pairs, floors)).where(F.col("count") >= min_count))
    within = (triples.select("lang", F.col("count").alias("longer"), F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored_pairs.join(within, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * DROP_SHARE, F.lit(True))).select(*scored_pairs.columns))
    return stored(best_phrases(kept.unionAll(cut_scores(triples, words.unionAll(pairs))), top))


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of two and three words of each language.

    Takes ``text, lang``; other columns are ignored. Words are in small letters;
    sentence signs and line ends separate phrases. A phrase occurs ``a`` times,
    its two parts ``l`` and ``r`` times, all words of the language ``n`` times.
    It scores a * a / (l * r) in millionths, for the cut where that is least.
    Phrases that mostly occur within one longer phrase are left out. Null texts
    are empty, a null language is ``und``, repeated rows count each time. Ties
    go to the more frequent phrase, then by bytes.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    all_words = stored(count_words(texts).where((F.col("count") >= min_count) | F.col("phrase").isNull()))
    words = all_words.where("phrase is not null")
    pairs = stored(count_longer(texts, words).where(F.col("count") >= min_count))
    scored_pairs = stored(cut_scores(pairs, words))
    # Most phrases of three words score far too little to be listed. They are left out by the score of a pair some way
    # down the list. Where too many pairs above it belong to longer phrases, all are counted.
    reserve = RESERVE * top
    floors = stored(best_phrases(scored_pairs, reserve).where(F.col("rank") == reserve).select("lang", F.col("score").alias("floor")))
    best = rank_phrases(texts, words, pairs, scored_pairs, floors, top, min_count)
    full = floors.join(best.where(F.col("rank") == top), "lang").where("score >= floor").select("lang", "floor")
    if full.count() < floors.count():
        best = rank_phrases(texts, words, pairs, scored_pairs, full, top, min_count)
    total = all_words.where("phrase is null").select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
