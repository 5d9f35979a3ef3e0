"""URL filtering by domain rules and a weighted vocabulary.

Rules name a host and a path (``example.net/en/``); a rule holds for its host
and every subdomain when the URL's path starts with the rule's path, and the
longest rule that holds decides. URLs without a rule are judged by their words:
one strict term rejects, and so do several distinct soft terms. One Aho-Corasick
pass finds all terms; a hit counts only between non-alphanumeric characters, so
``essex.example`` holds no ``sex``.

Null and odd input: a null URL or one without ``://`` has an empty host and
path, fits no rule and, when null, has no terms, so it is allowed. Repeated rows
get equal verdicts; other columns, whatever their names, are kept unless this
operator writes a column of that name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import share_code

#: (verdict, host/path) of each rule.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Terms that reject a URL on their own.
STRICT_TERMS = ("porn", "porno", "xxx", "adult-x", "casino", "viagra", "escorts", "hentai", "warez", "spam")

#: Terms that also occur in harmless URLs; two different ones reject.
SOFT_TERMS = ("adult", "sex", "cheap", "pills", "free", "bets", "betting", "poker", "win", "jackpot", "loans",
              "ads", "track", "tracker", "popup", "crack", "torrent", "nude", "dating", "replica")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _automaton(strict: Sequence[str], soft: Sequence[str]):
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def _hits(url: str | None, automaton) -> tuple[int, int]:
    """Numbers of distinct strict and soft terms that stand alone in a URL."""
    text = unquote(url or "").lower()
    strict, soft = set(), set()
    for end, (term, is_strict) in automaton.iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
            (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES,
               strict_terms: Sequence[str] = STRICT_TERMS, soft_terms: Sequence[str] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """Add host, path, rule, strict_hits, soft_hits and verdict (allow or block) to each row."""
    share_code(pages.sparkSession)

    @F.pandas_udf("strict int, soft int")
    def term_hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(strict_terms, soft_terms)
        for series in urls:
            yield pd.DataFrame([_hits(u, automaton) for u in series], columns=["strict", "soft"])

    host, path = F.col("host"), F.col("path")
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # the longest comes to stand first
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    rejected = (F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_limit)
    return (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)),
                               "_hits": term_hits(F.col(url))})
            .withColumns({"strict_hits": F.col("_hits.strict"), "soft_hits": F.col("_hits.soft"), "_rule": chosen})
            .withColumns({"rule": F.col("_rule.rule"),
                          "verdict": F.coalesce(F.col("_rule.verdict"),
                                                F.when(rejected, "block").otherwise("allow"))})
            .drop("_hits", "_rule"))
