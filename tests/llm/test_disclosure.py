from __future__ import annotations

import hashlib
import os
import random
import re

from pitwall.llm.disclosure import find_disclosures, find_personal_data, luhn, sanitise, words_near
from pitwall.llm.jobs import personal_data

SCHEMA = "doc_id long, text string, base string, n_chars int"


def plain_search(text):
    """The same kinds by ordinary patterns, each match checked afterwards."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return ([("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
            + [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(int(p) <= 255 for p in m.group().split("."))]
            + [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
               if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15])


def test_matches_plain_patterns():
    rng = random.Random(9)
    # Made-up fragments that form valid, broken and touching addresses and numbers.
    parts = ["a", "b.c", "@", "@x.de", ".", "-", "+", "+49", "1", "25", "255", "256", "0001", " ", "(", ")", "ü", "%", "4111 1111 1111 1111",
             "4863730426282943", "1.2.3.4", "\n", "x@y.z"]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert find_personal_data(text) == plain_search(text), text
    assert find_personal_data("a" * 300_000 + "@" + "1" * 300_000 + "." * 1000) == []


def documents(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    filler = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, filler(60), "x", 1) for i in range(200)]
    # An invented person whose nickname stands by their address wherever it occurs, and common words beside it.
    rows += [(1000 + i, f"{filler(20)} the Grumbold of {filler(2)} g.b@mail.example {filler(20)}", "x", 1) for i in range(8)]
    rows += [(2000 + i, f"the {filler(10)} of", "x", 1) for i in range(100)]
    rows += [(3000, None, None, None), (3001, "", "", 0), (None, "call +49 (30) 1234567 now", "", 5), rows[200], rows[200]]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_revealing_words_are_found_and_replaced(spark):
    rows, docs = documents(spark)
    found = find_disclosures(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        words = {texts[r.doc_id][t.start:t.end] for t in r.terms}
        assert words == ({"Grumbold"} if r.doc_id and 1000 <= r.doc_id < 2000 else set())
    clean = sanitise(docs)
    assert clean.columns == docs.columns
    result = sorted((tuple(r) for r in clean.collect()), key=str)
    assert len(result) == len(rows)
    for doc_id, text, base, n_chars in result:
        if doc_id is None:
            assert text == "call [PHONE] now" and n_chars == len(text)
        elif 1000 <= doc_id < 2000:
            assert "[EMAIL]" in text and "Grumbold" not in text and n_chars == len(text)
        else:
            assert (text, n_chars) == next((r[1], r[3]) for r in rows if r[0] == doc_id)


def revealed(docs):
    """The words found to reveal personal data, by document."""
    texts = {r.doc_id: r.text for r in docs.collect()}
    return {r.doc_id: [texts[r.doc_id][t.start:t.end] for t in r.terms] for r in find_disclosures(docs).collect() if r.terms}


def test_names_beside_rare_entities(spark):
    # Invented people, addresses and numbers that occur once or twice, among common words.
    rows = [(i, "please write or call the office about this and that", "x", 1) for i in range(200)]
    rows += [(300, "please write the Grumbold about this g.b@mail.example or call", "x", 1),
             (301, "write or call zimmerlin at p.zimmerlin@mail.example about that", "x", 1),
             (302, "call the office quibbley +49 30 1234567 about this", "x", 1),
             (303, "write quibbley about that or this to q@mail.example please", "x", 1),
             (304, "please call Vantongeren about this 10.20.30.40 and that", "x", 1),
             (305, "the office or Vantongeren write 10.20.30.40 please", "x", 1),
             (306, "call unusually often +49 30 7654321 please", "x", 1)]
    assert revealed(spark.createDataFrame(rows, SCHEMA)) == {
        300: ["Grumbold"], 301: ["zimmerlin"], 302: ["quibbley"], 303: ["quibbley"], 304: ["Vantongeren"], 305: ["Vantongeren"]}


def test_ordinary_words_beside_an_address_stay(spark):
    # Invented addresses. A capital at the start of a sentence, and German nouns, are no names.
    rows = [(i, "please write or call the office about this and that", "x", 1) for i in range(200)]
    rows += [(300, "please call the office. Unusually z@mail.example is about this", "x", 1),
             (301, "Seldom write r.s@mail.example please", "x", 1), (302, "this is seldom", "x", 1),
             (303, "und der Garten k.l@mail.example ist this", "x", 1), (304, "und der Garten", "x", 1),
             (305, "der Geranientopf m.n@mail.example and that", "x", 1),
             (306, "write Kartoffel k.x@mail.example about", "x", 1), (307, "eine Kartoffel", "x", 1), (308, "Kartoffel this", "x", 1)]
    assert revealed(spark.createDataFrame(rows, SCHEMA)) == {}


def test_revealing_words_are_replaced_in_every_text(spark):
    # An invented person, named beside their address, far from it and in a text without it.
    filler = "please write or call the office about this and that " * 40
    rows = [(i, filler, "x", 1) for i in range(200)]
    rows += [(300, f"write Grumbold g.b@mail.example {filler}so says Grumbold, and", "x", 1), (301, "ask (grumbold) about this", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert revealed(docs) == {300: ["Grumbold", "Grumbold,"], 301: ["(grumbold)"]}
    clean = {r.doc_id: (r.text, r.n_chars) for r in sanitise(docs).collect()}
    assert len(clean) == len(rows) and clean[0] == (filler, 1)
    assert "rumbold" not in clean[300][0] + clean[301][0] and clean[301] == ("ask [TERM] about this", 21)


def test_personal_data_is_no_word_near_other_data():
    # A made-up contact list.
    text = " ".join(f"and n{i}@mail.example 10.0.{i // 250}.{i % 250}" for i in range(1500))
    assert {w["term"] for w in words_near(text, find_personal_data(text))} == {"and"}


def test_digest_of_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = personal_data(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_search(texts[r.doc_id])
        text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest() and r.spans.startswith(text)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in base)
                                                            for kind in ("email", "ip", "card", "phone")]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_disclosures(empty).count() == 0 and sanitise(empty).count() == 0
