"""URL filtering with pattern rules indexed by their rarest literal token.

A filter list can hold very many regular expressions, and nearly none of them
fit a given URL.  Every rule therefore names literal tokens that each URL it
fits must contain.  The tokens are counted over all URLs, each rule is filed
under its rarest one, and a URL only runs the rules filed under its own tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripmart.llm.columns import free_names

_TOKEN = re.compile(r"[a-z0-9]+")


class UrlRule(NamedTuple):
    """A regular expression over ``host + path`` with tokens every match contains; larger ``weight`` wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host (``example.com/en/``), its subdomains, and the paths that begin as written."""
    host = site.partition("/")[0]
    # The last token may go on in a longer URL unless a separator ends it.
    whole = _TOKEN.findall(re.sub(r"[a-z0-9]+$", "", site.lower())) if "/" in site else _TOKEN.findall(host.lower())
    return UrlRule(site, verdict, r"(?:[^/?#]*\.)?" + re.escape(site), tuple(whole), 1_000 + len(site))


def word_rule(word: str) -> UrlRule:
    """Blocks hosts with ``word`` (one or more tokens joined by hyphens) as a label part."""
    return UrlRule(word, "block", rf"(?:[^/?#]*[.-])?{re.escape(word)}(?:[.:-][^/?#]*)?(?:[/?#]|$)",
                   tuple(_TOKEN.findall(word)), 1)


#: Words that mark hosts of gambling, drug, adult and advertising sites.
JUNK_WORDS = ["casino", "bets", "betting", "poker", "pills", "viagra", "pharma", "porn", "xxx", "adult", "spam",
              "ads", "adserver", "track", "tracker", "malware", "phishing", "warez", "torrent", "loans"]
JUNK_RULES = [word_rule(w) for w in JUNK_WORDS]


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) host part of a URL; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(pages: DataFrame, rules: list[UrlRule], host: str = "host", path: str = "path") -> dict[str, int]:
    """How many times the rules' tokens occur over all URLs; no larger than the rule list."""
    wanted = pages.sparkSession.createDataFrame(sorted({(t,) for rule in rules for t in rule.tokens}), "token string")
    tokens = F.regexp_extract_all(F.lower(F.concat(host, path)), F.lit(r"[a-z0-9]+"), F.lit(0))
    counts = (pages.select(F.explode(F.array_distinct(tokens)).alias("token")).groupBy("token").count()
              .join(wanted, "token", "left_semi"))
    return {r["token"]: r["count"] for r in counts.collect()}


class RuleIndex:
    """Rules by their rarest token; rules without a token are tried on every URL."""

    def __init__(self, rules: list[UrlRule], counts: dict[str, int]):
        self.filed: dict[str | None, list[UrlRule]] = {}
        self.compiled: dict[str, re.Pattern] = {}
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            self.filed.setdefault(rarest, []).append(rule)

    def pattern(self, rule: UrlRule) -> re.Pattern:
        """The rule's compiled expression; most rules of a long list are never tried."""
        if rule.pattern not in self.compiled:
            self.compiled[rule.pattern] = re.compile(rule.pattern)
        return self.compiled[rule.pattern]

    def find(self, url: str) -> UrlRule | None:
        """The matching rule with the largest weight; the first by name among equals."""
        candidates = [c for t in {None, *_TOKEN.findall(url.lower())} for c in self.filed.get(t, ())]
        fitting = [rule for rule in candidates if self.pattern(rule).match(url)]
        return min(fitting, key=lambda r: (-r.weight, r.name), default=None)


def filter_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the name of the deciding ``rule`` and the ``verdict``.

    The matching rule of the largest weight decides; without one the rule is
    NULL and the verdict ``default``.  NULL URLs and text without ``://`` have
    an empty host and path, which site rules never fit.  Existing columns of
    these names are replaced.
    """
    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    index = pages.sparkSession.sparkContext.broadcast((rules, token_counts(parts, rules)))

    @arrow_udf("struct<rule: string, verdict: string>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        filed = RuleIndex(*index.value)
        for hosts, paths in batches:
            found = [filed.find(h + p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.array([{"rule": r.name if r else None, "verdict": r.verdict if r else default} for r in found],
                           pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    judged, = free_names(parts, "judged")
    decided = parts.withColumn(judged, judge("host", "path"))
    return decided.withColumns({"rule": F.col(f"{judged}.rule"), "verdict": F.col(f"{judged}.verdict")}).drop(judged)
