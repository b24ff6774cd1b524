"""Host and path rules for URLs, and a weighted vocabulary for those without a rule.

One Aho-Corasick pass finds every term of the vocabulary in a URL, in any of its
forms. A term counts only when no letter touches it on either side. One strict term rejects
the URL, and so do several distinct soft ones.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.tables import map_arrow

# Each term is listed with all its forms, separated by blanks; they count as one hit, so that
# /torrents/system.torrent has a single one.
# Terms that mark a page by themselves.
STRICT_TERMS = (
    "blowjob blowjobs", "bukkake", "camgirl camgirls", "camwhore camwhores", "creampie creampies", "cumshot cumshots",
    "deepthroat", "escorts", "gangbang gangbangs", "handjob handjobs", "hentai", "milf milfs", "porn porno pornos",
    "pornhub", "pornstar pornstars", "redtube", "sexcam sexcams", "sexchat", "sextube", "upskirt upskirts", "warez",
    "xhamster", "xnxx", "xvideos", "xxx", "youporn",
    "freebet freebets", "onlinecasino onlinecasinos", "pokies", "slotgacor", "judi-online", "situs-judi", "togel",
    "canadian-pharmacy", "buy-viagra buy-cialis buy-xanax buy-tramadol", "penis-enlargement",
    "buy-backlinks", "buy-followers", "get-rich-quick", "make-money-fast", "popunder popunders",
)
# Terms that also occur in harmless addresses.
SOFT_TERMS = (
    # Offers of any kind, which say little together but much beside another term.
    "free cheap cheapest discount discounts win wins winner winners gratis gratuit kostenlos",
    "bonus bonuses", "adult adults", "adult-x x-rated", "amateur amateurs", "babe babes", "bdsm",
    "boobs tits", "busty", "erotic erotica erotik", "escort", "fetish fetishes", "hardcore", "hookup hookups", "horny",
    "kinky", "naked", "nsfw", "nude nudes", "onlyfans", "orgy orgies", "playboy", "sex",
    "sexy", "slut sluts", "stripper strippers striptease", "swinger swingers", "voyeur",
    "webcam webcams", "dating",
    "baccarat", "bet bets", "betting apuestas sportwetten paris-sportifs", "bingo", "blackjack", "bookie bookies",
    "bookmaker bookmakers", "casino casinos", "gamble gambler gambling", "jackpot jackpots", "lottery lotteries lotto",
    "poker", "roulette", "slot slots", "sportsbook sportsbooks", "wager wagers wagering",
    "cialis tadalafil", "hydrocodone oxycodone", "levitra", "pharmacy pharmacies", "pill pills", "no-prescription without-prescription",
    "steroid steroids", "tramadol", "viagra sildenafil", "weight-loss weightloss", "xanax valium",
    "crack cracks cracked", "keygen keygens", "nulled", "torrent torrents",
    "ads adverts", "ads-track ad-tracker ads-tracker ads-tracking", "adserver adservers adserv doubleclick", "affiliate affiliates",
    "backlink backlinks", "clickbait", "spam spammer spammers", "sponsored",
    "spam-farm link-farm click-farm", "spam-links spam-site",
    "forex", "loan loans", "payday", "replica replicas",
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""
    host: str
    path: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lowered) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((at for at in map(rest.find, "?#") if at >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(ASCII_LOWER), slash + path


def match_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule that fits, by its host and path together, then by its host."""
    fitting, start = [], 0
    while True:
        fitting += [rule for rule in rules.get(host[start:], ()) if path.startswith(rule.path)]
        dot = host.find(".", start)
        if dot < 0:
            return max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)
        start = dot + 1


@functools.cache
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            for form in term.split():
                found.add_word(form, (len(form), term, is_strict))
    found.make_automaton()
    return found


def count_terms(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many distinct strict and soft terms stand in ``url`` with no letter beside them."""
    url = url.translate(ASCII_LOWER)
    hits: set[tuple[str, bool]] = set()
    for end, (length, term, is_strict) in automaton(strict, soft).iter(url):
        start = end - length + 1
        if not (start and url[start - 1].isalpha()) and not url[end + 1:end + 2].isalpha():
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def judge_urls(pages: DataFrame, rules: Iterable[Rule], strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, max_soft: int = 1) -> DataFrame:
    """``allow`` or ``block`` for every row of ``pages``, with the reasons.

    Takes ``page_id, url`` and ignores other columns; repeated rows are judged
    alike. The longest fitting rule decides; without one, a strict term or more
    than ``max_soft`` distinct soft terms block. A null, empty or unusual URL
    has an empty host and path, so no rule fits it. Rules and vocabulary are
    arguments sent to every task, so their size is the caller's choice.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def judge(batch: pa.RecordBatch) -> dict:
        rows = []
        for url in batch.column("url").to_pylist():
            host, path = split_url(url)
            rule = match_rule(host, path, by_host)
            n_strict, n_soft = count_terms(url or "", strict, soft)
            by_terms = "block" if n_strict or n_soft > max_soft else "allow"
            rows.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else by_terms,
                         n_strict, n_soft))
        columns = zip(*rows) if rows else [[]] * 6
        return {"page_id": batch.column("page_id"),
                **dict(zip(("host", "path", "rule", "verdict", "strict_terms", "soft_terms"), map(list, columns)))}

    return map_arrow(pages.select("page_id", "url"), judge,
                     "page_id long, host string, path string, rule string, verdict string, "
                     "strict_terms int, soft_terms int")
