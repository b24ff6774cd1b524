"""Token packing into windows of several context sizes.

Each task packs the documents of its own partition, so nothing is shuffled.
A document is cut into full long windows; its rest goes to the smallest
context size (tier) that holds it. Windows are then built from the longest
tier down: the rest that sets the tier comes first, and the gap behind it is
filled with the largest rests of shorter tiers that fit, cutting the last one.
Windows therefore come out full. What is left when a task ends is cut into
powers of two, which need no padding either.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pitwall.llm.tables import as_bytes

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 65_536
END_OF_DOCUMENT = 1

# How a byte-level tokenizer splits text before it merges bytes; no token crosses a split.
SPLITS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Signs outside these ranges may count as letters in one library and not in another. Texts with
# such signs, or with the name of a special token, go through the tokenizer whole.
UNSURE = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba-\xbb\xbf-\u052f\u2010-\u205e\u20a0-\u20bf]")
MAX_KNOWN = 400_000

PIECE_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                ("tier", pa.int64()), ("step_group", pa.int64())]
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
                "tier long, step_group long")


class TokenEncoder:
    """Token ids of texts as little-endian 32-bit integers, with the ids of repeated words kept."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsure = re.compile("|".join([UNSURE.pattern, *special]))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a letter stands for each byte
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if self.unsure.search(text) else SPLITS.findall(text) for text in texts]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        new = set().union(*filter(None, split)).difference(self.known)
        words = [part for part in new if part[0] == " " and part[1:2].isalpha()]
        self.known.update(zip(words, self._encode_words(words)))
        others = list(new.difference(words))
        self.known.update(zip(others, self._encode_all(others)))
        whole = iter(self._encode_all([text for text, parts in zip(texts, split) if parts is None]))
        return [next(whole) if parts is None else b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that begin with a space, encoded as one text and cut by the tokens' lengths."""
        if not words:
            return []
        ids = self._encode_all(["".join(words)])[0]
        token_ends = np.cumsum(self.token_bytes[np.frombuffer(ids, "<u4")])
        word_ends = np.cumsum([len(word.encode()) for word in words])
        cuts = [0, *(4 * np.searchsorted(token_ends, word_ends) + 4).tolist()]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]


@functools.cache
def encoder(path: str) -> TokenEncoder:
    """One encoder for each worker process."""
    return TokenEncoder(path)


class Piece(NamedTuple):
    """``length`` tokens of a document from ``start`` on; ``ids`` holds the whole document."""
    doc_id: int | None
    ids: bytes
    start: int
    length: int


class Rests:
    """Pieces shorter than the longest window, by length."""

    def __init__(self):
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths = 0  # bit n is set while there are pieces of length n
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.by_length.setdefault(piece.length, []).append(piece)
        self.lengths |= 1 << piece.length
        self.tokens += piece.length

    def take(self, most: int) -> Piece | None:
        """The longest piece of at most ``most`` tokens."""
        length = (self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1
        if length < 1:
            return None
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece

    def fill(self, size: int) -> list[Piece]:
        """Pieces of exactly ``size`` tokens together, the last one cut; needs that many tokens."""
        window, gap = [], size
        while gap:
            piece = self.take(gap)
            if piece is None:  # all are longer than the gap: cut the shortest
                piece = self.take((self.lengths & -self.lengths).bit_length() - 1)
                self.add(piece._replace(start=piece.start + gap, length=piece.length - gap))
                piece = piece._replace(length=gap)
            window.append(piece)
            gap -= piece.length
        return window


def tier_of(length: int, tiers: tuple[int, ...]) -> int:
    return min(tier for tier in tiers if tier >= length)


def pack_rests(rests: Rests, tiers: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows as (tier, pieces) until too few tokens are left; all of them if ``last``."""
    while rests.tokens >= tiers[0] or (last and rests.tokens):
        tier = tier_of(rests.lengths.bit_length() - 1, tiers)
        if tier > rests.tokens:
            tier = 1 << (rests.tokens.bit_length() - 1)
        yield tier, rests.fill(tier)


def pack_documents(docs: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, buffer_tokens: int = 2_000_000) -> DataFrame:
    """One row for each piece of a document, placed in a sequence.

    Takes ``doc_id, text``; other columns are ignored. A document's ids are
    those of its text and an end mark, so an empty or null text has one. Every
    id is in exactly one piece. ``ids`` holds the piece's ids as little-endian
    32-bit integers. ``tiers`` are powers of two, longest first. A
    ``step_group`` holds sequences of one tier and ``step_tokens`` tokens (only
    a task's last group of a tier has fewer), so the steps of a training run
    cost the same. A file path names the tokenizer on every executor. Numbers
    are derived from the partition, so ``docs`` must return its rows in a stable
    order, as tables do; store the result of a shuffle first.
    """
    tiers = tuple(sorted(tiers, reverse=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 33
        next_id, in_tier = first_id, dict.fromkeys(tiers, 0)
        rests, full, waiting = Rests(), [], 0

        def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for size, pieces in windows:
                tier, offset = tier_of(size, tiers), 0
                # Groups of different tiers get numbers apart: the tier's place in the list counts first.
                group = in_tier[tier] // step_tokens * len(tiers) + tiers.index(tier)
                in_tier[tier] += size
                for doc_id, ids, start, length in pieces:
                    out.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, next_id,
                                offset, tier, first_id + group))
                    offset += length
                next_id += 1
            columns = list(zip(*out)) or [[]] * len(PIECE_FIELDS)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, PIECE_FIELDS)],
                                              schema=pa.schema(PIECE_FIELDS))

        def slices() -> Iterator[tuple[list, list[str]]]:
            """Documents in groups of about a million characters."""
            doc_ids, texts, size = [], [], 0
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    texts.append((text.as_py() or b"").decode("utf-8", "replace"))
                    doc_ids.append(doc_id)
                    size += len(texts[-1])
                    if size > 1_000_000:
                        yield doc_ids, texts
                        doc_ids, texts, size = [], [], 0
            yield doc_ids, texts

        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for doc_ids, texts in slices():
            for doc_id, ids in zip(doc_ids, encoder(tokenizer_path).encode(texts)):
                ids += end
                length = len(ids) // 4
                whole = length - length % tiers[0]
                full += [(tiers[0], [Piece(doc_id, ids, at, tiers[0])]) for at in range(0, whole, tiers[0])]
                if length > whole:
                    rests.add(Piece(doc_id, ids, whole, length - whole))
                waiting += length
                if waiting > buffer_tokens:
                    yield rows(full + list(pack_rests(rests, tiers, last=False)))
                    full, waiting = [], 0
        yield rows(full + list(pack_rests(rests, tiers, last=True)))
        encoder(tokenizer_path).known.clear()  # workers live on after a task

    return docs.select("doc_id", as_bytes()).mapInArrow(pack, PIECE_SCHEMA)
