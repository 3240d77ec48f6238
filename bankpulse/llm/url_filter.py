"""URL filter: site rules first, then a weighted vocabulary of unwanted terms.

One Aho-Corasick pass finds every term of the vocabulary in a URL. A hit counts only where
the term stands alone, not inside a longer word. One strict term rejects the URL, and so do
several different soft terms, which are harmless one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Terms that reject a URL alone; the forms of a term stand between bars. One escort may be a car.
STRICT_TERMS = (
    "camgirls|camgirl", "cialis", "escorts", "hentai", "malware", "phishing", "porn", "porno", "viagra", "warez", "xxx",
)
#: Terms that reject a URL only together.
SOFT_TERMS = (
    "ads|ad", "adult|adults", "bet|bets", "bonus|bonuses", "casino|casinos", "cheap", "click|clicks", "crack|cracks",
    "dating", "farm|farms", "free", "jackpot|jackpots", "loan|loans", "pharmacy|pharmacies", "pills|pill", "poker",
    "popup|popups", "replica|replicas", "slots|slot", "spam", "track|tracks", "win|wins",
)


@dataclass(frozen=True)
class UrlPolicy:
    """Rules are ``(host and path prefix, verdict)``, such as ``("example.com/en/", "block")``."""

    rules: tuple[tuple[str, str], ...] = ()
    strict_terms: tuple[str, ...] = STRICT_TERMS
    soft_terms: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = 2


@lru_cache(maxsize=8)
def _matcher(policy: UrlPolicy) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for strict, terms in ((False, policy.soft_terms), (True, policy.strict_terms)):
        for term in terms:
            for form in term.lower().split("|"):
                found.add_word(form, (form, term, strict))
    found.make_automaton()
    return found


@lru_cache(maxsize=8)
def _rules_by_host(policy: UrlPolicy) -> dict[str, list[tuple[str, str, str]]]:
    """For each rule host: its path prefixes, longest first, with rule and verdict."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in policy.rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, verdict))
    for prefixes in by_host.values():
        prefixes.sort(key=lambda x: -len(x[0]))
    return by_host


def term_hits(url: str, policy: UrlPolicy) -> tuple[int, int]:
    """Distinct strict and soft terms that stand alone in the URL; all forms of a term count as one."""
    matcher = _matcher(policy)
    if matcher.kind != ahocorasick.AHOCORASICK:
        return 0, 0
    text = url.lower()
    strict, soft = set(), set()
    for end, (form, term, is_strict) in matcher.iter(text):
        before, after = end - len(form), end + 1
        if (before >= 0 and text[before].isalnum()) or (after < len(text) and text[after].isalnum()):
            continue
        (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def matching_rule(host: str, path: str, policy: UrlPolicy) -> tuple[str | None, str | None]:
    """The longest rule, with its verdict, whose host is ``host`` or a parent domain of it."""
    by_host, best = _rules_by_host(policy), (0, None, None)
    labels = host.split(".")
    for i in range(len(labels)):
        for prefix, rule, verdict in by_host.get(".".join(labels[i:]), ()):
            if path.startswith(prefix):
                if len(rule) > best[0]:
                    best = (len(rule), rule, verdict)
                break
    return best[1], best[2]


def _judge(policy: UrlPolicy):
    @F.pandas_udf("rule string, verdict string, strict_hits int, soft_hits int")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for urls, hosts, paths in batches:
            rows = []
            for url, host, path in zip(urls, hosts, paths):
                strict, soft = term_hits(url or "", policy)
                rule, verdict = matching_rule(host, path, policy)
                verdict = verdict or (BLOCK if strict or soft >= policy.soft_limit else ALLOW)
                rows.append((rule, verdict, strict, soft))
            yield pd.DataFrame(rows, columns=["rule", "verdict", "strict_hits", "soft_hits"])

    return judge


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, policy: UrlPolicy = UrlPolicy()) -> DataFrame:
    """Judge every ``url``; returns ``page`` (the input row), host, path, rule, verdict and hits.

    The longest fitting rule decides; without one the vocabulary does. A NULL URL, or one
    without ``://``, has an empty host and path, so that no rule fits it.
    """
    rows = pages.select(F.struct("*").alias("page")).select(
        "page", url_host(F.col("page.url")).alias("host"), url_path(F.col("page.url")).alias("path")
    )
    return rows.withColumn("found", _judge(policy)("page.url", "host", "path")).select("page", "host", "path", "found.*")
