"""Near-duplicate groups by SimHash fingerprints.

A 64-bit fingerprint is embedded as the bit counts of 32 two-bit segments. The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints that link are close in the embedding as well. Segments
are dealt to groups, and fingerprints that differ in few bits agree in the
counts of all but a few groups: each choice of groups makes a grid, and linked
fingerprints meet in a cell of one grid at least. Within a cell the Manhattan
distance rules pairs out before the bits are compared. A cell reports each
fingerprint once, with the smallest one that it reaches, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.tables import as_bytes, map_arrow, split_words, stored

HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
MAX_CELL = 20_000
# Row k holds the eight bits of the byte k.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text: bits set in over half of its shingles' hashes; 0 without a word."""
    words = split_words(text.lower() if text else None)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, n, 100_000):
        part = words[at:min(n, at + 100_000) + shingle_words - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(word) + 1 for word in part]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
        ends = ends[min(shingle_words, len(part)) - 1:].tolist()
        digests = b"".join([xxhash.xxh64_digest(joined[start:end], HASH_SEED) for start, end in zip(starts, ends)])
        columns = np.frombuffer(digests, np.uint8).reshape(-1, 8)
        for k in range(8):
            counts[k] += np.bincount(columns[:, k], minlength=256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * counts.ravel() > n).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint as a signed long, for every row."""
    def measure(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
        return {"doc_id": batch.column("doc_id"), "bits": pa.array(found.view(np.int64))}

    return map_arrow(docs.select("doc_id", as_bytes()), measure, "doc_id long, bits long")


def segment_counts(bits: Column) -> Column:
    """The bit count of each two-bit segment in unary (00, 01 or 11), so that the Manhattan
    distance of two embeddings is the number of bits in which they differ."""
    high = F.shiftrightunsigned(bits, 1)
    both = bits.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(bits.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS)))


def grid_masks(max_distance: int) -> list[int]:
    """Bits of the embedding that name a cell, for each grid; as signed longs.

    The segments form ``max_distance + 3`` groups. At most ``max_distance``
    groups differ between linked fingerprints, so some three groups agree.
    """
    groups = np.array_split(np.arange(SEGMENTS), max_distance + 3)
    masks = [sum(3 << (2 * int(segment)) for group in chosen for segment in group) for chosen in combinations(groups, 3)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def link_cell(bits: np.ndarray, counts: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of one cell that reach another, each with the first of those it reaches."""
    ends, roots = [], []
    while len(bits) > 1:
        root, todo = bits[0], [(bits[0], counts[0])]
        bits, counts = bits[1:], counts[1:]
        while todo and len(bits):
            point, embedded = todo.pop()
            near = np.bitwise_count(counts ^ embedded) <= max_distance  # the lower bound
            near[near] = np.bitwise_count(bits[near] ^ point) <= max_distance
            if near.any():
                ends.append(bits[near])
                roots.append(np.full(int(near.sum()), root))
                todo += zip(bits[near], counts[near])
                bits, counts = bits[~near], counts[~near]
    return (np.concatenate(ends), np.concatenate(roots)) if ends else (bits[:0], bits[:0])


def link_fingerprints(distinct: DataFrame, max_distance: int = 2, max_cell: int = MAX_CELL) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``bits``) within ``max_distance`` bits.

    A cell above ``max_cell`` fingerprints is dealt into parts, and every two
    parts meet in a task of their own, so no task holds more than two parts and
    no pair is lost.
    """
    members = (distinct.select("bits", segment_counts(F.col("bits")).alias("counts"))
               .withColumn("grid", F.explode(F.array(*[
                   F.struct(F.lit(k).alias("k"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
                   for k, mask in enumerate(grid_masks(max_distance))])))
               .select("bits", "counts", "grid.k", "grid.cell"))
    shared = members.groupBy("k", "cell").count().where("count > 1")
    parts = F.ceil(F.col("count") / max_cell).cast("int")
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    met = (members.join(shared, ["k", "cell"]).withColumn("parts", parts).withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("bits", "counts", "k", "cell", F.least("part", "other").alias("low"),
                   F.greatest("part", "other").alias("high")))
    groups = ["k", "cell", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in (*groups, "bits", "counts")])
            waiting = rows if waiting is None else np.concatenate([waiting, rows])
            # The last group may go on in the next batch.
            last = np.flatnonzero((waiting[:, :4] != waiting[-1, :4]).any(axis=1))
            complete = int(last[-1]) + 1 if len(last) else 0
            yield from linked(waiting[:complete])
            waiting = waiting[complete:]
        if waiting is not None:
            yield from linked(waiting)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        starts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
        found = [link_cell(group[:, 4].view(np.uint64), group[:, 5].view(np.uint64), max_distance)
                 for group in np.split(rows.copy(order="F"), starts)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)],
                                         names=["a", "b"])

    return met.repartition(*groups).sortWithinPartitions(*groups, "bits").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The group of near copies of every row of ``docs``.

    Takes ``doc_id, text``; other columns are ignored. Fingerprints link when at
    most ``max_distance`` bits differ, and ``component_id`` is the smallest
    document id reachable over links. Texts without a word, null ones included,
    share the fingerprint zero. Null ids get a group but never name one; a group
    of null ids alone has a null name.
    """
    printed = stored(fingerprints(docs, shingle_words))
    distinct = stored(printed.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(distinct, max_distance))
    named = (distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
             .withColumn("component", F.coalesce("component", "bits")))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (printed.join(named.select("bits", "component").join(names, "component"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    Repeated rows of that document stay, and so do rows without an id whose group has no id.
    """
    kept = (near_duplicates(docs, shingle_words, max_distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
