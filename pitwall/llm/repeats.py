"""Removal of word sequences that occur earlier in the corpus.

All suffixes of all texts would be many times the corpus, so only those that
can share a deep node of the suffix tree travel. A suffix is filed under the
smallest-hashed run of eight words within its first twenty, its prefix key:
suffixes with the same twenty words have the same key, and neighbouring
suffixes mostly share theirs and travel as one segment of text. Keys that occur
once are dropped first. A key that very many suffixes share, as those around a
common line do, gets a longer prefix: all twenty words. Such suffixes are filed
one by one and need no search, so their groups need no memory, whatever their
size. Groups of other keys that fit in memory make a subtree each;
its nodes at a depth of twenty words are told apart by names that double in
length from word to word pair and on. Every leaf of such a node but the first
in the corpus starts a repeat, and overlapping ones add up to maximal repeats.

Copies within one batch of documents meet before they travel, so a passage
found in every document reaches its group once for each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import as_bytes, split_words, stored

WINDOW = 20
KEY_WORDS = 8
GROUP_WORDS = 4_000_000
HEAVY_RUNS = 50_000  # a key with more runs than this is filed by whole windows
FACTOR = 0x9E3779B97F4A7C15
NO_ID = (1 << 63) - 1  # rows without an id come last

RUN = "array<struct<start: long, end: long>>"


def names(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name of the ``length`` codes from each position on, joined from names of half the length."""
    out, done, power, size, factor = None, 0, codes, 1, FACTOR
    while done < length:
        if length & size:
            part = power[done:]
            out = part if out is None else out[:len(part)] * np.uint64(factor) + part
            done += size
        if done < length:
            power = power[:-size] * np.uint64(factor) + power[size:] if len(power) > size else power[:0]
            size, factor = 2 * size, factor * factor % 2**64
    return out


def word_codes(words: list[bytes]) -> np.ndarray:
    """64 bits for each word, as shorter codes are equal for some of the many ids in a large corpus."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    out = (codes + np.uint64(1)) * np.uint64(FACTOR)
    return out ^ (out >> np.uint64(29))


def key_names(codes: np.ndarray) -> np.ndarray:
    return mixed(names(mixed(codes), KEY_WORDS))


def prefix_keys(codes: np.ndarray) -> np.ndarray:
    """The key of the suffix at each position with a whole window: its least-named run of key words."""
    if len(codes) < WINDOW:
        return np.zeros(0, np.int64)
    least = key_names(codes)
    reach, span = 1, WINDOW - KEY_WORDS + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = span - reach
    return (np.minimum(least[:-rest], least[rest:]) if rest else least).view(np.int64)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def repeated_runs(codes: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the key of a run stands at several places in it, as in text that goes round in circles."""
    if not len(keys):
        return np.zeros(0, bool)
    found, places = key_names(codes).view(np.int64), np.zeros(len(keys), np.int8)
    for offset in range(min(WINDOW - KEY_WORDS + 2, len(found))):
        part = found[offset:offset + len(keys)]
        places[:len(part)] += part == keys[:len(part)]
    return np.maximum.reduceat(places, starts) > 1


def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of a key. Within a batch, the first run of a repeated key is ``2`` (known
    to repeat), the others are ``3`` (need no further search); single ones are ``1``."""
    for batch in batches:
        found, circles = [], []
        for text in batch.column("text"):
            codes = word_codes(split_words(text.as_py()))
            starts = run_starts(keys := prefix_keys(codes))
            found.append(keys[starts])
            circles.append(repeated_runs(codes, keys, starts))
        rows = np.repeat(batch.column("row_key").to_numpy(), [len(keys) for keys in found])
        _, first, place, count = np.unique(keys := np.concatenate(found), return_index=True, return_inverse=True,
                                           return_counts=True)
        state = np.where(count[place] > 1, 3, np.where(np.concatenate(circles), 2, 1)).astype(np.int8)
        state[first[count > 1]] = 2
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys), pa.array(state)], names=["row_key", "key", "state"])


def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose key occurs elsewhere. Rows arrive by key, so equal keys stand together."""
    last, waiting = None, None  # the last key and its first row, if that is not known to repeat
    for batch in batches:
        rows, keys, state = (batch.column(k).to_numpy() for k in range(3))
        if not len(keys):
            continue
        same = keys[1:] == keys[:-1]
        live = (state > 1) | np.concatenate([[keys[0] == last], same]) | np.concatenate([same, [False]])
        if waiting is not None and keys[0] == last:
            rows, keys, live = np.append(rows, waiting), np.append(keys, last), np.append(live, True)
        end = len(state) - 1
        last, waiting = keys[end], None if live[end] else rows[end]
        yield pa.RecordBatch.from_arrays([pa.array(rows[live]), pa.array(keys[live])], names=["row_key", "key"])


SEGMENT_FIELDS = pa.schema([("key", pa.int64()), ("doc", pa.int64()), ("row_key", pa.int64()), ("start", pa.int64()),
                            ("words", pa.binary()), ("end", pa.int64())])
SEGMENTS = "key long, doc long, row_key long, start long, words binary, end long"


def joined_runs(owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring windows, given in order of owner and place."""
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) != 1) | (np.diff(owner) != 0)
    return np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])


def cut_windows(windows: list[tuple[np.ndarray, ...]]) -> list[tuple]:
    """Rows for windows of heavy keys (name, doc, row_key, start), filed by name and without words. Only the
    first of equal windows in a batch is looked up further, the others are repeats as they stand."""
    name, doc, row_key, start = map(np.concatenate, zip(*windows))
    order = np.lexsort((row_key, start, doc, name))
    new = np.append(True, name[order][1:] != name[order][:-1])
    leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeat = np.zeros(len(order), bool)
    repeat[order] = (doc[order] != doc[leader]) | (start[order] != start[leader])
    rows = [(key, d, row, at, b"", at + WINDOW) for key, d, row, at in zip(*(c[~repeat].tolist() for c in (name, doc, row_key, start)))]
    known = np.flatnonzero(repeat)
    known = known[np.lexsort((start[known], row_key[known]))]
    first, last = joined_runs(row_key[known], start[known])
    return rows + [(0, d, row, at, None, end + WINDOW) for d, row, at, end in zip(
        *(c.tolist() for c in (doc[known[first]], row_key[known[first]], start[known[first]], start[known[last]])))]


def cut_segments(batches: Iterator[pa.RecordBatch], heavy: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The text of every run of a repeated key. Copies within the batch have no words but an ``end``:
    they are repeats as they stand. Runs of ``heavy`` keys are cut into windows."""
    for batch in batches:
        segments: dict[bytes, tuple] = {}
        rows, windows = [], []
        for doc, row_key, text, live in zip(*(batch.column(name) for name in ("doc", "row_key", "text", "live"))):
            codes = word_codes(split_words(text.as_py()))
            keys, doc, row_key = prefix_keys(codes), doc.as_py(), row_key.as_py()
            starts = run_starts(keys)
            ends = np.append(starts[1:], len(keys)) + WINDOW - 1
            chosen = np.isin(keys[starts], live.values.to_numpy())
            if len(heavy) and (split := chosen & np.isin(keys[starts], heavy)).any():
                chosen &= ~split
                at = np.flatnonzero(np.repeat(split, np.diff(np.append(starts, len(keys)))))
                windows.append((names(mixed(codes), WINDOW)[at].view(np.int64), np.full(len(at), doc), np.full(len(at), row_key), at))
            for start, end in zip(starts[chosen].tolist(), ends[chosen].tolist()):
                words, this = codes[start:end].tobytes(), (doc, start, row_key, int(keys[start]), end)
                first = segments.setdefault(words, this)
                if first is not this:
                    if this[:2] < first[:2]:
                        segments[words], this = this, first
                    if this[:2] != segments[words][:2]:
                        rows.append((this[3], this[0], this[2], this[1], None, this[4]))
        rows += [(key, doc, row_key, start, words, end) for words, (doc, start, row_key, key, end) in segments.items()]
        rows += cut_windows(windows) if windows else []
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, SEGMENT_FIELDS)],
                                         schema=SEGMENT_FIELDS)


def search_subtree(table: pa.Table) -> pa.RecordBatch:
    """Runs of words (by row) whose windows start earlier in the corpus, among segments of whole key groups."""
    doc, row_key, start = (table.column(name).to_numpy() for name in ("doc", "row_key", "start"))
    words = [np.frombuffer(w.as_py(), np.uint64) for w in table.column("words")]
    sizes = np.array([len(w) for w in words])
    leaves = sizes - WINDOW + 1
    firsts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), leaves)
    within = np.arange(leaves.sum()) - np.repeat(np.cumsum(leaves) - leaves, leaves)
    node = names(mixed(np.concatenate(words)), WINDOW)[firsts[owner] + within]
    at = start[owner] + within
    order = np.lexsort((at, doc[owner], node))
    new = np.concatenate([[True], node[order][1:] != node[order][:-1]])
    leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeat = np.zeros(len(order), bool)
    repeat[order] = (doc[owner[order]] != doc[owner[leader]]) | (at[order] != at[leader])
    chosen = np.flatnonzero(repeat)
    # Neighbouring windows of a segment make one run.
    starts = np.ones(len(chosen), bool)
    starts[1:] = (np.diff(chosen) > 1) | (owner[chosen][1:] != owner[chosen][:-1])
    ends = np.append(starts[1:], True)[:len(chosen)]
    return pa.RecordBatch.from_arrays([pa.array(row_key[owner[chosen[starts]]]), pa.array(at[chosen[starts]]),
                                       pa.array(at[chosen[ends]] + WINDOW)], names=["row_key", "start", "end"])


def later_windows(batch: pa.RecordBatch, leader: tuple | None) -> tuple[pa.RecordBatch, tuple]:
    """Windows that equal an earlier one, and the first window (name, doc, start) of the last name.

    Windows arrive in order of name, document and place; ``leader`` comes from the batch before.
    """
    name, doc, start = (np.append(first, batch.column(column).to_numpy()) for column, first in zip(
        ("key", "doc", "start"), leader or (batch.column("key")[0].as_py(), batch.column("doc")[0].as_py(), batch.column("start")[0].as_py())))
    new = np.append(True, name[1:] != name[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeat = (doc != doc[first]) | (start != start[first])
    return batch.filter(pa.array(repeat[1:])).select(["row_key", "start", "end"]), tuple(c[first[-1]] for c in (name, doc, start))


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats of all segments; keys arrive in order and are taken in groups of bounded size."""
    waiting, size, leader = [], 0, None
    for batch in batches:
        copies = batch.filter(batch.column("words").is_null())
        yield copies.select(["row_key", "start", "end"])
        length = pc.binary_length(batch.column("words"))
        windows = batch.filter(pc.equal(length, 0))
        if windows.num_rows:
            repeats, leader = later_windows(windows, leader)
            yield repeats
        batch = batch.filter(pc.greater(length, 0))
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.column("words").nbytes // 8
        if size > GROUP_WORDS:
            table = pa.Table.from_batches(waiting)
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if whole:
                yield search_subtree(table.slice(0, whole))
                table = table.slice(whole)
                waiting, size = table.combine_chunks().to_batches(), table.column("words").nbytes // 8
    if waiting:
        yield search_subtree(pa.Table.from_batches(waiting))


def kept_words(text: bytes | None, runs: list[dict] | None) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the kept words joined by one space."""
    words = split_words(text)
    if not runs:
        return len(words), 0, b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, [run["start"] for run in runs], 1)
    np.add.at(change, [run["end"] for run in runs], -1)
    kept = np.cumsum(change[:-1]) == 0
    return len(words), int((~kept).sum()), b" ".join([word for word, keep in zip(words, kept.tolist()) if keep])


def filed_suffixes(keyed: DataFrame) -> DataFrame:
    """The suffixes that may repeat, under their prefix keys, as ``cut_segments`` makes them of ``row_key, doc_id, text``."""
    runs = keyed.select("row_key", "text").mapInArrow(find_keys, "row_key long, key long, state byte")
    # Runs known to repeat and not needed by others may go anywhere.
    route = F.when(F.col("state") == 3, F.xxhash64("row_key", "key")).otherwise(F.col("key"))
    repeated = stored(runs.repartition(route).sortWithinPartitions("key", F.desc("state"))
                      .mapInArrow(keep_repeated, "row_key long, key long"))
    # One key at most for every HEAVY_RUNS runs of the corpus.
    heavy = np.array([row[0] for row in repeated.groupBy("key").count().where(F.col("count") > HEAVY_RUNS).collect()], np.int64)
    live = repeated.groupBy("row_key").agg(F.collect_set("key").alias("live"))
    return (keyed.join(live.hint("shuffle_hash"), "row_key")
            .select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "row_key", "text", "live")
            .mapInArrow(partial(cut_segments, heavy=heavy), SEGMENTS))


def remove_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Every row of ``docs`` without the words of windows of twenty that start earlier.

    Takes ``doc_id, text``; other columns are ignored. Earlier means in a
    document with a smaller id, or before in the same one; documents without an
    id come last. Windows are judged on the texts as given. Returns ``doc_id,
    n_words, n_removed`` and the kept words joined by one space as ``text``, or
    with ``digest`` their SHA-256 as ``kept_sha256``. Null texts have no words.
    Rows that share an id count as one document, so repeated rows all stay.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), as_bytes())
    segments = filed_suffixes(keyed)
    route = F.when(F.col("words").isNull(), F.xxhash64("row_key", "start")).otherwise(F.col("key"))
    repeats = (segments.repartition(route).sortWithinPartitions("key", "doc", "start")
               .mapInArrow(find_repeats, "row_key long, start long, end long")
               .groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("runs")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [kept_words(text.as_py(), runs.as_py()) for text, runs in zip(batch.column("text"), batch.column("runs"))]
            kept = [hashlib.sha256(row[2]).hexdigest() if digest else row[2].decode("utf-8", "replace") for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([row[0] for row in rows], pa.int64()),
                                              pa.array([row[1] for row in rows], pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", name])

    name = "kept_sha256" if digest else "text"
    return (keyed.join(repeats.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "runs")
            .mapInArrow(finish, f"doc_id long, n_words long, n_removed long, {name} string"))
