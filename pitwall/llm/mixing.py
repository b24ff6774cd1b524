"""Mix of document sources at target weights, in blocks of words spread over output shards.

The words of a source, laid end to end, are cut into blocks of fixed length.
Every slot of the mix lands in a random output shard, so a shard's counts by
source are multinomial. They are drawn by halving the range of shards with
seeded binomials, which lets each task find the counts and first slot of its
own shard while the totals stay exact. Slot i of a source holds the block that
a pseudorandom permutation of the source's blocks gives for i, one permutation
for each pass over the source. Documents meet the slots by block number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pitwall.llm.tables import WORD_PATTERN, stored

BLOCK_WORDS = 64
SHARD_BLOCKS = 16_384
MAX_PASSES = 3
ROWS_PER_PART = 10_000
SLOT_SCHEMA = "shard long, position long, source_rank int, pass int, block long"


def repeating_weights(*weights: float) -> Callable[[int], list[float]]:
    """Weights for any number of sources, repeating the given ones."""
    return lambda n: [weights[k % len(weights)] for k in range(n)]


def target_words(sizes: list[int], weights: list[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Words to take of each source: shares of all words by weight, none above ``max_passes`` times its size.

    What a source cannot give is shared again among the others by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if left * weights[k] / total > max_passes * sizes[k]}
        for k in full or open_:
            targets[k] = max_passes * sizes[k] if full else left * weights[k] / total
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ -= full
    return targets


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)`` sends each index.

    A four-round Feistel network permutes the next power of four; results
    outside the range are sent on until they fall inside.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo[todo] = out[todo] >= n
    return out.astype(np.int64)


def shard_counts(slots: np.ndarray, shard: int, n_shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First slot and number of slots of each source in one shard."""
    first, counts, low, high = np.zeros_like(slots), slots.copy(), 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        before = np.random.default_rng([seed, low, high]).binomial(counts, (middle - low) / (high - low))
        if shard < middle:
            counts, high = before, middle
        else:
            first, counts, low = first + before, counts - before, middle
    return first, counts


def lay_out(docs: DataFrame) -> DataFrame:
    """Documents with their ``size`` in words and the ``first_word`` they hold in their source.

    The running sum is taken in parts, so that a large source spreads over many
    tasks: totals of the parts first, then positions within each part.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
                        .cast("long").alias("size"), *(["row_key"] if "row_key" in docs.columns else []))
    sized = stored(sized)
    parts = max(1, sized.count() // ROWS_PER_PART)
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
               .select(F.col("source").alias("of_source"), F.col("part").alias("of_part"),
                       F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start")))
    earlier = (Window.partitionBy("source", "part").orderBy("doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (sized.withColumn("in_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
            .withColumn("first_word", F.col("in_part") + F.col("part_start"))
            .drop("part", "in_part", "of_source", "of_part", "part_start"))


def mix(docs: DataFrame, weights: Callable[[int], list[float]], seed: int = 7,
        block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The laid-out documents and the mix of their words.

    The mix has a row for each document's share of a block in a shard: the
    shard, the position there, the pass over the source, and the share's first
    word (within the document) and length. ``weights`` gives the weight of each
    source in code point order, null last. One row per source comes to the
    driver, as weights are set for each. Reruns give the same mix.
    """
    spark = docs.sparkSession
    documents = stored(lay_out(docs))
    sources = sorted(((r.source, r.size) for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in sources]
    targets = target_words(sizes, weights(len(sources)))
    blocks = [-(-size // block_words) for size in sizes]
    slots = np.array([min(MAX_PASSES * n, round(target * n / size)) if size else 0
                      for target, size, n in zip(targets, sizes, blocks)], np.int64)
    n_shards = int(slots.sum()) // SHARD_BLOCKS + 1

    def fill_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(shard) for frame in frames for shard in frame["id"]):
            first, counts = shard_counts(slots, shard, n_shards, seed)
            position, done = np.random.default_rng([seed, shard]).permutation(int(counts.sum())), 0
            for rank in np.flatnonzero(counts):
                index = np.arange(first[rank], first[rank] + counts[rank])
                passes, block = index // blocks[rank], index % blocks[rank]
                for turn in np.unique(passes):
                    block[passes == turn] = permute(block[passes == turn], blocks[rank],
                                                    (seed * MAX_PASSES + int(turn)) * len(blocks) + int(rank))
                yield pd.DataFrame({"shard": shard, "position": position[done:done + counts[rank]],
                                    "source_rank": int(rank), "pass": passes, "block": block})
                done += counts[rank]

    filled = (spark.range(n_shards, numPartitions=min(n_shards, 10_000)).mapInPandas(fill_shards, SLOT_SCHEMA))
    table = spark.createDataFrame([(name, rank, size, float(target)) for rank, ((name, size), target)
                                   in enumerate(zip(sources, targets))],
                                  "of_source string, source_rank int, source_size long, target double")
    documents = (documents.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of_source")))
                 .drop("of_source"))
    last_word = F.col("first_word") + F.col("size") - 1
    shares = (documents.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("first_word") / block_words),
                                                        F.floor(last_word / block_words))))
              .withColumns({"from_word": F.greatest(F.lit(0), F.col("block") * block_words - F.col("first_word")),
                            "to_word": F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("first_word"))})
              .withColumn("n_words", F.col("to_word") - F.col("from_word"))
              .select("source_rank", "block", "first_word", "from_word", "n_words",
                      *(["row_key"] if "row_key" in docs.columns else [])))
    # Spark cannot tell how many slots a shard makes and would broadcast them all.
    return documents, filled.join(shares.hint("merge"), ["source_rank", "block"])


def mixed_sizes(docs: DataFrame, weights: Callable[[int], list[float]]) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Takes ``doc_id, text, source``; other columns are ignored. A null or blank
    text has size 0 and gives nothing. Each row of ``docs`` gives one row;
    repeated rows share their source's words like any others.
    """
    documents, mixed = mix(docs, weights)
    taken = mixed.groupBy("source_rank", "first_word").agg(F.sum("n_words").alias("mixed_words"))
    taken = taken.withColumn("has_words", F.lit(True))
    return (documents.withColumn("has_words", F.col("size") > 0)
            .join(taken, ["source_rank", "first_word", "has_words"], "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("mixed_words", F.lit(0)).alias("taken")))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The words in ``spans`` (first word, length), in order; a whole text stays as it is."""
    joined: list[list[int]] = []
    for start, length in sorted(spans):
        if joined and joined[-1][1] == start:
            joined[-1][1] += length
        else:
            joined.append([start, start + length])
    words = text.split()
    if joined == [[0, len(words)]]:
        return text
    return b" ".join(b" ".join(words[start:end]) for start, end in joined)


@F.arrow_udf(BinaryType())
def cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([cut_words(text.as_py(), [(span["from_word"], span["n_words"]) for span in found.as_py()])
                     for text, found in zip(texts, spans)], pa.binary())


def mixed_documents(docs: DataFrame, weights: Callable[[int], list[float]]) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document has one row for each pass that takes words of it, holding those
    words; ``n_chars``, if present, is their length. Documents of which nothing
    is taken, and those without a word, have no row.
    """
    key = F.xxhash64(*[F.col(f"`{name}`") for name in ("doc_id", "source", "text")])
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("row_key"))
    _, mixed = mix(keyed.select("doc.doc_id", "doc.source", "doc.text", "row_key"), weights)
    spans = (mixed.groupBy("row_key", "pass").agg(F.collect_list(F.struct("from_word", "n_words")).alias("spans"))
             .groupBy("row_key").agg(F.collect_list("spans").alias("passes")))
    taken = (keyed.dropDuplicates(["row_key"]).join(spans, "row_key").select("doc", F.explode("passes").alias("spans"))
             .select("doc", cut_texts(F.col("doc.text").cast("binary"), "spans").cast("string").alias("text")))
    columns = {name: F.col("doc").getField(name) for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return taken.select(*[column.alias(name) for name, column in columns.items()])
