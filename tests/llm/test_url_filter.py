from __future__ import annotations

import os
import random
import re

from pitwall.llm.jobs import URL_RULES
from pitwall.llm.url_filter import SOFT_TERMS, STRICT_TERMS, judge_urls

SCHEMA = "page_id long, url string, host string"


def verdicts(spark, urls):
    rows = judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], SCHEMA), URL_RULES).collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)]


def test_longest_rule_decides(spark):
    assert verdicts(spark, [
        "http://Sub.Example.NET/en/1?x=/de/", "https://example.net/de/1", "https://notexample.com/de/1",
        "https://m.example.com/de/#a", "https://a.org/fr/2", "https://a.org/en/2", "http://a.net", "http://a.net?q/",
    ]) == [
        ("sub.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/1", "net/", "block"),
        ("notexample.com", "/de/1", None, "allow"), ("m.example.com", "/de/", "example.com/de/", "block"),
        ("a.org", "/fr/2", "org/fr/", "allow"), ("a.org", "/en/2", None, "allow"), ("a.net", "", None, "allow"),
        ("a.net", "", None, "allow")]


def test_terms_need_boundaries(spark):
    assert [v[3] for v in verdicts(spark, [
        "http://a.com/XXX/1", "http://a.com/xxxl", "http://a.com/casino", "http://a.com/casino-casino",
        "http://a.com/casino/poker2", "http://essex.com/alphabet", None, "", "porn", "://porn.com", "http://ü.com/\n/ä"])] == [
        "block", "allow", "allow", "allow", "block", "allow", "allow", "allow", "block", "block", "allow"]


def test_vocabulary_tells_unwanted_addresses_from_clean_ones(spark):
    # Made-up addresses.
    unwanted = ["http://m.casino-win.a.com/en/4.html", "https://free-bets.a.com/5#top", "http://cheap-pills.a.com/6",
                "http://adult-x.a.com/", "http://spam-farm.a.com/7", "http://m.ads-track.a.com/?page=2&ref=x",
                "http://a.com/buy-viagra", "http://a.com/casinos/jackpots", "http://a.com/free-nudes", "http://pornos.a.com"]
    clean = ["http://a.com/torrents/system.torrent", "http://a.com/win/free-editor", "http://a.com/cheap-flights?offer=free",
             "http://a.com/farm-loans", "http://a.com/spam-filter", "http://a.com/pharmacy/opening-hours",
             "http://a.com/track/9?ref=x",
             "http://a.com/adult-education", "http://a.com/home-loans/buy", "http://a.com/pharmacy/prescriptions",
             "http://essex.com/scunthorpe", "http://a.com/bet/bets", "http://a.com/loan/loans"]
    assert [v[3] for v in verdicts(spark, unwanted + clean)] == ["block"] * len(unwanted) + ["allow"] * len(clean)


def plain_verdict(url: str | None) -> tuple:
    """Every rule and every form of every term tried by itself."""
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    scheme, host, path = re.fullmatch(r"(?s)(.*?://)?([^/?#]*)([^?#]*).*", url or "").groups()
    host, path = (lower(host), path) if scheme else ("", "")
    fitting = [(len(rule.host + rule.path), rule.host + rule.path, rule.verdict) for rule in URL_RULES
               if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
    if fitting:
        return host, path, *max(fitting)[1:]
    stands = lambda form: re.search(rf"(?<![^\W\d_]){re.escape(form)}(?![^\W\d_])", lower(url or ""))
    strict, soft = (sum(any(map(stands, term.split())) for term in terms) for terms in (STRICT_TERMS, SOFT_TERMS))
    return host, path, None, "block" if strict or soft > 1 else "allow"


def test_verdicts_equal_trying_every_rule_and_term(spark, data_dir):
    # Made-up addresses, put together from terms, hosts of rules and odd parts.
    draw = random.Random(5)
    parts = [form for term in (*STRICT_TERMS, *SOFT_TERMS) for form in term.split()]
    parts += ["net", "example.net", "example.com", "org", "/en/", "/de/", "/fr/", "?", "#", "ä", "Q", "7", "://", "a", ""]
    urls = ["".join(draw.choice(["http://", "", "HTTPS://x."]) if k == 0 else draw.choice(parts) + draw.choice([".", "/", "-", "", "_"])
                    for k in range(draw.randint(1, 6))) for _ in range(1500)]
    landed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet")).select("url").collect()
    urls += [row.url for row in landed] + [None, "", "\n://\n"]
    assert verdicts(spark, urls) == [plain_verdict(url) for url in urls]


def test_no_urls(spark):
    assert verdicts(spark, []) == []
