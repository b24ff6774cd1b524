"""Personal data in texts, and the words around it that give it away.

Email and network addresses, card and phone numbers are found by their form;
each distinct value is a protected entity. A word written near an entity can
reveal it even when the entity itself is removed. How strongly is estimated
from the whole corpus: the pointwise mutual information of word and entity,
as a share of the information that the entity holds. A share of 1 means that
the word never occurs without the entity. Words above one threshold are
generalised, above a higher one removed. Copies of one passage are no evidence
of their own, and beside an entity that occurs once every rare word seems to
belong to it. So a pair must occur in several different contexts, or the word
must be a name. Part of the address it stands by is one. A capital makes a name
only within a sentence, if the corpus hardly writes the word small or without
the entity, and if they met twice or the address holds its initial. For other
words the share is weighted by how often they stand near personal data of any kind.
Revealing words are then looked up in every whole text.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from pitwall.llm.tables import as_bytes, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
# The patterns take whole runs at once (possessively), so a long run is read once.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONTEXT_CHARS = 200
CONTEXT_WORDS = 8
MIN_CONTEXTS = 3
MIN_ENTITIES = 2
MIN_MEETINGS = 2
MIN_PART = 4  # letters of a word looked for in an address
CAPITAL, INITIAL, IN_ADDRESS = 1, 2, 3  # evidence that a word is a name
SENTENCE_ENDS = ("", *".!?:;\n\r\u2026")
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
MAX_COUNTED = 300_000
MARKS = 1 << 26

SPAN = "struct<kind: string, start: long, end: long>"
NEAR = "struct<entity: long, term: string, start: long, end: long, context: long, name: int>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each at-sign is tried with all that can stand before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", free)


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points) of all personal data, by kind, then start."""
    digits = lambda found: re.sub("[^0-9]", "", found.group())
    return ([("email", *span) for span in find_emails(text)]
            + [("ip", *m.span()) for m in IP.finditer(text)
               if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text)
               if m.end() - m.start() >= 16 and 16 <= len(number := digits(m)) <= 19 and luhn(number)]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def term_of(word: str) -> str:
    return word.strip(string.punctuation).lower()


class Taken:
    """The parts of a text that are personal data, joined where they overlap or touch."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted((start, end) for _, start, end in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def name_evidence(text: str, start: int, end: int, address: str) -> int:
    """How much a word is written like a name: part of the local part of ``address``, capitalised within
    a sentence with its initial there, or only capitalised."""
    bare, local = text[start:end].strip(string.punctuation), address.rpartition("@")[0]
    if len(bare) >= MIN_PART and bare.lower() in local:
        return IN_ADDRESS
    before = text[max(0, start - 20):start].rstrip(" \t\"'([")
    if not bare[:1].isupper() or before[-1:] in SENTENCE_ENDS:
        return 0
    return INITIAL if bare[0].lower() in re.split("[^a-z]", local) else CAPITAL


def words_near(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """The words around each span that are no personal data themselves."""
    taken = Taken(spans)
    for kind, start, end in spans:
        value = text[start:end].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[start:end])
        entity = xxhash.xxh64_intdigest(f"{kind}:{value}") - (1 << 63)
        low, high = max(0, start - CONTEXT_CHARS), end + CONTEXT_CHARS
        before = [m.span() for m in WORD.finditer(text, low, start) if m.start() > low or not low][-CONTEXT_WORDS:]
        after = [m.span() for m in WORD.finditer(text, end, high) if m.end() < high][:CONTEXT_WORDS]
        near = [(s, e) for s, e in before + after
                if term_of(text[s:e]) and not taken.overlaps(s, e)]
        context = xxhash.xxh64_intdigest(" ".join(text[s:e] for s, e in near)) - (1 << 63)
        for s, e in near:
            yield {"entity": entity, "term": term_of(text[s:e]), "start": s, "end": e, "context": context,
                   "name": name_evidence(text, s, e, value)}


def find_in_documents(docs: DataFrame) -> DataFrame:
    """For every row its key, its personal data and the words near it."""
    schema = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()),
                        ("base", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
                        ("near", pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("start", pa.int64()),
                                                     ("end", pa.int64()), ("context", pa.int64()),
                                                     ("name", pa.int32())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, near = [], []
            for value in batch.column("text"):
                text = (value.as_py() or b"").decode("utf-8", "replace")
                spans = find_personal_data(text)
                base.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
                near.append(list(words_near(text, spans)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"),
                                              pa.array(base, schema.field("base").type),
                                              pa.array(near, schema.field("near").type)], schema=schema)

    return (docs.select("doc_id", row_key().alias("row_key"), as_bytes())
            .mapInArrow(find, f"doc_id long, row_key long, base array<{SPAN}>, near array<{NEAR}>"))


def row_key() -> Column:
    """Rows with the same key are copies of one row and get the same result."""
    return F.xxhash64("doc_id", "text")


def document_frequencies(docs: DataFrame) -> DataFrame:
    """In how many documents each term of the corpus occurs, and in how many in small letters; counted
    in the tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        small: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column("text"):
                words = set((value.as_py() or b"").decode("utf-8", "replace").translate(BLANKS).split(" "))
                terms = {term_of(word) for word in words}
                counts.update(terms)
                small.update(terms & words)
                if len(counts) > MAX_COUNTED:
                    yield flush(counts, small)
        yield flush(counts, small)

    def flush(counts: Counter[str], small: Counter[str]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64()),
                                            pa.array([small[term] for term in counts], pa.int64())], names=["term", "n", "small"])
        counts.clear()
        small.clear()
        return batch

    return (docs.select(as_bytes()).mapInArrow(count, "term string, n long, small long")
            .groupBy("term").agg(F.sum("n").alias("term_docs"), F.sum("small").alias("small_docs")))


BLANKS = {code: " " for code in range(0x09, 0x0E)}


def disclosing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``entity, term, disclosure`` for the words that reveal an entity strongly enough."""
    near = found.where(F.size("near") > 0).select("row_key", F.explode("near").alias("w")).select("row_key", "w.*")
    entities = near.groupBy("entity").agg(F.count_distinct("row_key").alias("entity_docs"))
    pairs = (near.groupBy("entity", "term").agg(F.count_distinct("row_key").alias("both"),
                                                F.count_distinct("context").alias("contexts"),
                                                F.max("name").alias("name")))
    # One entity for each document, so that near copies of a passage count as one.
    anywhere = (near.groupBy("term", "row_key").agg(F.min("entity").alias("entity"))
                .groupBy("term").agg(F.count("*").alias("near_docs"), F.count_distinct("entity").alias("entities")))
    total = F.lit(float(max(2, found.count())))
    information = F.log(total / F.col("entity_docs"))
    mutual = F.log(F.col("both") * total / (F.col("entity_docs") * F.greatest("term_docs", "both")))
    # Written as a name, and hardly ever without the entity, however large the corpus.
    rarely_else = (F.col("small_docs") * 2 <= F.col("term_docs")) & (F.col("both") * 2 >= F.col("term_docs"))
    name = (F.col("name") == IN_ADDRESS) | rarely_else & (
        (F.col("name") == INITIAL) | (F.col("name") == CAPITAL) & (F.col("both") >= MIN_MEETINGS))
    weight = (F.when((F.col("contexts") >= MIN_CONTEXTS) | name, 1.0)
              .when(F.col("entities") >= MIN_ENTITIES, F.col("near_docs") / F.greatest("term_docs", "near_docs"))
              .otherwise(0.0))
    return (pairs.join(entities, "entity").join(anywhere, "term").join(document_frequencies(docs), "term")
            .withColumn("disclosure", F.when(information > 0, weight * mutual / information).otherwise(0.0))
            .where(F.col("disclosure") >= GENERALISE_FROM).select("entity", "term", "disclosure"))


def marks(numbers: DataFrame) -> bytes:
    """A bit for each number (modulo ``MARKS``) in the only column, so its size does not grow with the rows."""
    place = F.pmod(F.col(numbers.columns[0]), F.lit(MARKS)) + 1
    rows = (numbers.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    out = bytearray(MARKS // 8)
    for bucket, bits in rows:
        out[(bucket - 1) * len(bits):bucket * len(bits)] = bits
    return bytes(out)


def is_marked(number: int, bits: bytes) -> bool:
    place = number % MARKS
    return bool(bits[place >> 3] >> (place & 7) & 1)


class MarkedWords(dict):
    """Whether the term of a word is marked, remembered for each word."""

    def __init__(self, bits: bytes):
        super().__init__()
        self.bits = bits

    def __missing__(self, word: str) -> bool:
        if len(self) >= MAX_COUNTED:
            self.clear()
        found = self[word] = is_marked(crc32(term_of(word).encode()), self.bits)
        return found


def look_up(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``row_key, disclosure, spans``: where each of ``terms`` stands in the whole texts, except within personal data.

    Marks leave out nearly all other words before the join, which is exact.
    """
    bits = marks(terms.select(F.crc32("term")))
    schema = pa.schema([("row_key", pa.int64()), ("term", pa.string()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = MarkedWords(bits)
        for batch in batches:
            rows = []
            for key, value in zip(batch.column("row_key").to_pylist(), batch.column("text")):
                text = (value.as_py() or b"").decode("utf-8", "replace")
                words = set(filter(marked.__getitem__, set(text.translate(BLANKS).split(" "))))
                if not words:
                    continue
                taken, places = Taken(find_personal_data(text)), defaultdict(list)
                for m in WORD.finditer(text):
                    if m.group() in words and not taken.overlaps(*m.span()):
                        places[term_of(m.group())].append({"start": m.start(), "end": m.end()})
                rows += [{"row_key": key, "term": term, "spans": spans} for term, spans in places.items()]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return (docs.select(row_key().alias("row_key"), as_bytes())
            .mapInArrow(find, "row_key long, term string, spans array<struct<start: long, end: long>>")
            .join(terms, "term").select("row_key", "disclosure", "spans"))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, base, terms`` for every row of ``docs``.

    Takes ``doc_id, text``; other columns are ignored. ``base`` lists the
    personal data found by form, ``terms`` every occurrence of a word that
    reveals personal data of the corpus, with its highest ``disclosure``. Null
    and empty texts hold neither. Repeated rows get the same result and count
    once as evidence.
    """
    found = stored(find_in_documents(docs))
    revealing = stored(disclosing_terms(found, docs).groupBy("term").agg(F.max("disclosure").alias("disclosure")))
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                    F.col("disclosure").alias("disclosure")))
    terms = (look_up(docs, revealing).groupBy("row_key")
             .agg(F.sort_array(F.flatten(F.collect_set(spans))).alias("terms")))
    return (found.select("doc_id", "row_key", "base").join(terms, "row_key", "left")
            .withColumn("terms", F.coalesce("terms", F.array().cast(
                "array<struct<start: long, end: long, disclosure: double>>"))))


def written(spans: Column, kind: Column | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind,
                                                                     s["start"].cast("string"), s["end"].cast("string"))))


def redact(text: str, base: list[dict], terms: list[dict]) -> str:
    """Personal data becomes its kind in brackets; revealing words are generalised or removed."""
    cuts = [(s["start"], s["end"], f"[{s['kind'].upper()}]") for s in base]
    cuts += [(t["start"], t["end"], "" if t["disclosure"] >= REMOVE_FROM else "[TERM]") for t in terms]
    parts, done = [], 0
    for start, end, instead in sorted(cuts):
        if start >= done:
            parts += [text[done:start], instead]
        done = max(done, end)
    return "".join(parts) + text[done:]


@F.arrow_udf(StringType())
def redact_texts(texts: pa.Array, base: pa.Array, terms: pa.Array) -> pa.Array:
    """Texts with nothing found (null) stay as they are."""
    return pa.array([redact(text.as_py(), spans.as_py(), words.as_py()) if spans.is_valid and text.is_valid else text.as_py()
                     for text, spans, words in zip(texts, base, terms)], pa.string())


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the words that reveal it replaced in ``text``.

    All rows and columns stay; ``n_chars``, if present, follows the new text.
    Only texts marked as having something to replace are joined with what was found.
    """
    found = stored(find_disclosures(docs).where((F.size("base") > 0) | (F.size("terms") > 0))
                   .dropDuplicates(["row_key"]).drop("doc_id"))
    bits = marks(found.select("row_key"))

    def marked(keys: pa.Array) -> pa.Array:
        place = keys.to_numpy(zero_copy_only=False) % MARKS
        return pa.array((np.frombuffer(bits, np.uint8)[place >> 3] >> (place & 7) & 1).astype(bool))

    suspect = F.arrow_udf(marked, BooleanType())(row_key())
    joined = (docs.where(suspect).select(row_key().alias("row_key"), F.struct("*").alias("doc"))
              .join(found, "row_key", "left").withColumn("clean_text", redact_texts("doc.text", "base", "terms")))
    columns = {name: F.col("doc").getField(name) for name in docs.columns} | {"text": F.col("clean_text")}
    if "n_chars" in columns:
        columns["n_chars"] = (F.when(F.col("base").isNull(), columns["n_chars"]).otherwise(F.char_length("clean_text"))
                              .cast(docs.schema["n_chars"].dataType))
    return docs.where(~suspect).unionByName(joined.select(*[column.alias(name) for name, column in columns.items()]))
